"""Evaluation metrics and reports for binary classifiers.

Predictions have the columns ``actual``, ``predicted`` and ``probability`` (of class 1, or null if the model
provides none), and metrics are grouped by ``group_cols``. Rows with a null ``actual`` are ignored.
Counts are partially aggregated before the shuffle, so groups can be of any size.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fungo.functions.arrays import nested_literal
from fungo.functions.numeric import safe_divide, totals
from fungo.operators.lookup import join_lookup
from fungo.operators.ordering import running_totals
from fungo.sources.workspace import materialize

# The (actual, predicted) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ["accuracy", "precision", "recall", "f1", "loss", "roc_auc"]
PROBABILITY_FLOOR = 2.0**-52

_SKETCH_POINTS = 400
_SKETCH_ACCURACY = 5_000


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the four confusion matrix cells."""
    return [
        F.expr(f"count_if(actual = {a} AND predicted = {p}) AS {cell}")
        for cell, (a, p) in CONFUSION_CELLS.items()
    ]


def confusion_rates() -> dict[str, Column]:
    """Return expressions for the metrics derived from confusion counts; each is 0 if its denominator is zero."""
    return {
        "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
        "precision": safe_divide("tp", "tp + fp"),
        "recall": safe_divide("tp", "tp + fn"),
        "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    }


def threshold_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and log loss in a single aggregation.

    The loss falls back to the error rate if the group has no probabilities or only one class.
    """
    return _with_metrics(
        _filter_labelled(predictions).groupBy(*group_cols).agg(*_metric_aggregates())
    )


def all_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``threshold_metrics`` and the exact ROC AUC in a single scan.

    A null probability falls back to the predicted class, ties count as half, and single-class groups get an AUC of 0.5.
    """
    score = F.coalesce("probability", F.col("predicted").cast("double")).alias("score")
    score_counts = (
        _filter_labelled(predictions)
        .groupBy(*group_cols, score)
        .agg(*_metric_aggregates())
        .withColumn("negatives", F.expr("fp + tn"))
    )
    mann_whitney_u = F.expr(
        "sum((tp + fn) * (negatives_so_far - negatives / 2)) AS pairs_won"
    )
    totals_df = (
        running_totals(score_counts, group_cols, ["score"], ["negatives"])
        .groupBy(*group_cols)
        .agg(*totals([*CONFUSION_CELLS, "loss_sum", "loss_count"]), mann_whitney_u)
    )
    roc_auc = F.expr(
        "coalesce(try_divide(pairs_won, double(n_positive) * n_negative), 0.5D)"
    )
    return _with_metrics(totals_df).withColumn("roc_auc", roc_auc).drop("pairs_won")


def fold_averages(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate per-fold ``all_metrics`` output into unweighted metric means and total counts for each group."""
    return fold_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("n_folds"),
        *totals(["n_rows", "n_positive", *CONFUSION_CELLS]),
        *(F.avg(name).alias(name) for name in METRICS),
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into one row per cell, with each cell's share of its true class."""
    cells = ", ".join(
        f"struct({a}L AS actual, {p}L AS predicted, {cell} AS n_rows)"
        for cell, (a, p) in CONFUSION_CELLS.items()
    )
    matrix = counts.selectExpr(*group_cols, *CONFUSION_CELLS, f"inline(array({cells}))")
    return matrix.withColumn(
        "share_of_actual", safe_divide("n_rows", "if(actual = 1, tp + fn, fp + tn)")
    ).drop(*CONFUSION_CELLS)


def class_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one row of metrics per class from confusion counts, treating that class (``actual``) as positive."""
    stack_expr = "stack(2, 1L, tp, fp, fn, tn, 0L, tn, fn, fp, tp) AS (actual, hits, false_alarms, misses, rejections)"
    per_class_df = counts.selectExpr(*group_cols, stack_expr).toDF(
        *group_cols, "actual", *CONFUSION_CELLS
    )
    return per_class_df.withColumns({"support": F.expr("tp + fn"), **confusion_rates()})


def class_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each class present, plus their macro and weighted averages."""
    rates = ["precision", "recall", "f1"]
    stack_expr = "stack(3, string(actual), 1L, 'macro avg', 1L, 'weighted avg', support) AS (report_line, weight)"
    return (
        class_metrics(counts, group_cols)
        .where("tp + fp + fn > 0")
        .selectExpr(*group_cols, *rates, "support", "accuracy", stack_expr)
        .groupBy(*group_cols, "report_line")
        .agg(
            *(
                safe_divide(f"sum({name} * weight)", "sum(weight)").alias(name)
                for name in rates
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def roc_curve(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC curve with each distinct probability as a threshold; a rate is null if its class is absent."""
    return _cumulative_counts_by_threshold(predictions, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def precision_recall_curve(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 with each distinct probability as an inclusive threshold."""
    cumulative_counts = _cumulative_counts_by_threshold(
        predictions, group_cols
    ).selectExpr(
        *group_cols,
        "threshold",
        "positives_so_far + negatives_so_far AS n_flagged",
        "positives_so_far AS tp",
        "positives_total",
    )
    rates = {
        "precision": safe_divide("tp", "n_flagged"),
        "recall": safe_divide("tp", "positives_total"),
        "f1": safe_divide("2 * tp", "n_flagged + positives_total"),
    }
    return cumulative_counts.withColumns(rates).drop("positives_total")


def approximate_roc_curve(
    predictions: DataFrame, group_cols: Sequence[str], steps: int = 100
) -> DataFrame:
    """Approximate the ROC curve at ``steps + 1`` evenly spaced FPR values, and its AUC, for groups with both classes.

    A quantile sketch reduces each class to 400 equally weighted scores in one pass, so only the sketches are
    sorted or shuffled. TPR and FPR are within about 0.002 of their exact values.
    """
    levels = nested_literal(
        [(point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)],
        "array<double>",
    )
    sketches = [
        F.percentile_approx(
            F.expr(f"if(actual = {label}, probability, NULL)"), levels, _SKETCH_ACCURACY
        ).alias(name)
        for label, name in enumerate(["negatives", "positives"])
    ]

    @F.pandas_udf("tpr ARRAY<DOUBLE>, approx_auc DOUBLE")
    def compute_curves(negatives: pd.Series, positives: pd.Series) -> pd.DataFrame:
        curves = []
        for neg_scores, pos_scores in zip(negatives, positives):
            # Fraction of positive scores > and >= each negative score, in descending score order.
            tpr_gt, tpr_ge = (
                1
                - np.searchsorted(pos_scores, neg_scores[::-1], side) / len(pos_scores)
                for side in ("right", "left")
            )
            curves.append(
                (
                    np.append(tpr_gt, 1)[
                        np.arange(steps + 1) * len(neg_scores) // steps
                    ],
                    (tpr_gt + tpr_ge).mean() / 2,
                )
            )
        return pd.DataFrame(curves, columns=["tpr", "approx_auc"])

    return (
        _filter_scored(predictions)
        .groupBy(*group_cols)
        .agg(*sketches)
        .where("negatives IS NOT NULL AND positives IS NOT NULL")
        .select(*group_cols, compute_curves("negatives", "positives").alias("curve"))
        .selectExpr(
            *group_cols,
            "posexplode_outer(curve.tpr) AS (point_no, tpr)",
            "curve.approx_auc",
        )
        .selectExpr(
            *group_cols, "point_no", f"point_no / {steps} AS fpr", "tpr", "approx_auc"
        )
    )


def mistakes(predictions: DataFrame) -> DataFrame:
    """Return the misclassified rows, with the error type and the probability of the predicted class."""
    return predictions.where("actual <> predicted").selectExpr(
        "*",
        "if(predicted = 1, 'false_positive', 'false_negative') AS error_type",
        "if(predicted = 1, probability, 1 - probability) AS confidence",
    )


def shared_misclassifications(
    predictions: DataFrame, example_keys: Sequence[str], model_col: str
) -> DataFrame:
    """Return the misclassified rows, each with the number of models that misclassified the same example."""
    misclassified_df = mistakes(predictions)
    model_counts = misclassified_df.groupBy(*example_keys).agg(
        F.count_distinct(model_col).alias("n_models_wrong")
    )
    return join_lookup(misclassified_df, materialize(model_counts), example_keys)


def quality_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Build all evaluation reports for one model. ``metrics`` has one row, with a null AUC if only one class occurs."""
    group_cols = ["_model"]
    predictions = materialize(predictions.withColumn("_model", F.lit("only")))
    metrics_df = materialize(all_metrics(predictions, group_cols))
    totals_df = metrics_df.agg(
        *totals(["n_rows", "n_positive", *CONFUSION_CELLS]),
        F.expr("max(if(n_positive IN (0, n_rows), NULL, roc_auc)) AS roc_auc"),
    )
    rates = confusion_rates()
    reports = {
        "metrics": totals_df.withColumns(rates).select(
            "n_rows", "n_positive", *CONFUSION_CELLS, *rates, "roc_auc"
        ),
        "confusion_matrix": confusion_matrix(metrics_df, group_cols),
        "class_report": class_report(metrics_df, group_cols),
        "roc_curve": roc_curve(predictions, group_cols),
        "precision_recall_curve": precision_recall_curve(predictions, group_cols),
        "mistakes": mistakes(predictions),
    }
    return {name: report.drop(*group_cols) for name, report in reports.items()}


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.where("actual IS NOT NULL")


def _filter_scored(predictions: DataFrame) -> DataFrame:
    return _filter_labelled(predictions).where("probability IS NOT NULL")


def _metric_aggregates() -> list[Column]:
    true_class_prob = "if(actual = 1, probability, 1 - probability)"
    clipped_prob = f"least(greatest({true_class_prob}, {PROBABILITY_FLOOR}D), 1 - {PROBABILITY_FLOOR}D)"
    return [
        *confusion_counts(),
        F.expr(f"sum(if(probability IS NULL, 0D, -ln({clipped_prob}))) AS loss_sum"),
        F.count("probability").alias("loss_count"),
    ]


def _with_metrics(totals_df: DataFrame) -> DataFrame:
    count_cols = {
        "n_rows": F.expr("tp + fp + fn + tn"),
        "n_positive": F.expr("tp + fn"),
        "n_negative": F.expr("fp + tn"),
    }
    loss = F.expr(
        "if(least(loss_count, n_positive, n_negative) > 0, loss_sum / loss_count, 1 - accuracy)"
    )
    return (
        totals_df.withColumns(count_cols | confusion_rates())
        .withColumn("loss", loss)
        .drop("loss_sum", "loss_count")
    )


def _counts_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return predictions.groupBy(
        *group_cols, F.col("probability").alias("threshold")
    ).agg(
        F.expr("count_if(actual = 1) AS positives"),
        F.expr("count_if(actual = 0) AS negatives"),
    )


def _cumulative_counts_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts = _counts_by_threshold(_filter_scored(predictions), group_cols)
    return running_totals(
        counts, group_cols, [F.desc("threshold")], ["positives", "negatives"]
    )

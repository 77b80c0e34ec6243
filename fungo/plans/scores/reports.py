"""Reports that aggregate a training run's prediction log across folds and splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fungo.operators import metrics

MODEL_KEY = ["run_id", "model_name"]
MODEL_SPLIT_KEY = [*MODEL_KEY, "split_name"]


def summarise_cross_validation(score_log_df: DataFrame) -> DataFrame:
    """Return the unweighted mean of each model's metrics and confusion counts across folds."""
    fold_metrics_df = metrics.all_metrics(
        score_log_df.where("split_name = 'cv' AND fold IS NOT NULL"),
        [*MODEL_KEY, "fold"],
    )
    mean_count_exprs = (
        f"bigint(rint({cell} / n_folds)) AS mean_{cell}"
        for cell in metrics.CONFUSION_CELLS
    )
    return metrics.fold_averages(fold_metrics_df, MODEL_KEY).selectExpr(
        *MODEL_KEY, "n_folds", *metrics.METRICS, *mean_count_exprs
    )


def compare_models(score_log_df: DataFrame) -> DataFrame:
    """Return one row per model with accuracy and AUC by split, flagging each run's best by validation AUC only."""
    scores_df = score_log_df.withColumn(
        "fold", F.expr("if(split_name = 'cv', fold, NULL)")
    )
    model_metrics_df = (
        metrics.all_metrics(scores_df, [*MODEL_SPLIT_KEY, "fold"])
        .groupBy(*MODEL_KEY)
        .agg(
            F.expr("avg(accuracy) FILTER (WHERE fold IS NOT NULL) AS cv_accuracy"),
            *(
                F.expr(
                    f"max({metric}) FILTER (WHERE split_name = '{split}') AS {split}_{suffix}"
                )
                for suffix, metric in {"accuracy": "accuracy", "auc": "roc_auc"}.items()
                for split in ("validation", "test")
            ),
        )
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("validation_auc", 12).desc_nulls_last(), "model_name"
    )
    return model_metrics_df.withColumn(
        "is_best",
        F.col("validation_auc").isNotNull() & (F.row_number().over(rank_window) == 1),
    )

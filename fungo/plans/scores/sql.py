"""Reference DuckDB SQL for the model evaluation queries, with AUC computed by pairwise comparison.

These statements document what the queries return and let the tests check them on small data.
"""

_GROUP = "run_id, model_name, split_name"
_LABELLED = "SELECT *, coalesce(probability, predicted) AS score FROM score_log WHERE actual IS NOT NULL"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _metrics_sql(keys: str) -> str:
    return f"""
        SELECT *, (tp + tn) / n_rows AS accuracy, {_ratio_sql("tp", "tp + fp")} AS precision,
               {_ratio_sql("tp", "tp + fn")} AS recall, {_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
               if(log_loss IS NULL OR tp + fn IN (0, n_rows), 1 - (tp + tn) / n_rows, log_loss) AS loss
        FROM (SELECT {keys}, count(*) AS n_rows,
                     count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
                     count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
                     count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
                     count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
                     avg(-ln(least(greatest(if(actual = 1, probability, 1 - probability), pow(2, -52)),
                                   1 - pow(2, -52)))) FILTER (probability IS NOT NULL) AS log_loss
              FROM ({_LABELLED}) GROUP BY {keys})"""


def _metrics_with_auc_sql(keys: str) -> str:
    return f"""
        SELECT m.*, coalesce(pairs.auc, 0.5) AS roc_auc
        FROM ({_metrics_sql(keys)}) m
        LEFT JOIN (SELECT {keys}, avg((sign(p.score - n.score) + 1) / 2) AS auc
                   FROM ({_LABELLED}) p JOIN ({_LABELLED}) n USING ({keys})
                   WHERE p.actual = 1 AND n.actual = 0 GROUP BY {keys}) pairs USING ({keys})"""


SCORE_METRICS = f"SELECT {_GROUP}, n_rows, accuracy, precision, recall, f1, loss FROM ({_metrics_sql(_GROUP)})"

SCORE_ROC_AUC = f"""
    SELECT {_GROUP}, tp + fn AS n_positive, fp + tn AS n_negative, roc_auc FROM ({_metrics_with_auc_sql(_GROUP)})"""

SCORE_CONFUSION_MATRIX = " UNION ALL ".join(
    f"""SELECT {_GROUP}, {actual}::BIGINT AS actual, {predicted}::BIGINT AS predicted,
               count(*) FILTER (l.actual = {actual} AND l.predicted = {predicted}) AS n_rows,
               {_ratio_sql("n_rows", f"count(*) FILTER (l.actual = {actual})")} AS share_of_actual
        FROM ({_LABELLED}) l GROUP BY {_GROUP}"""
    for actual in (0, 1)
    for predicted in (0, 1)
)

SCORE_CLASS_REPORT = f"""
    WITH counted AS (
        SELECT {_GROUP}, class, count(*) FILTER (actual = class) AS support,
               count(*) FILTER (predicted = class) AS called,
               count(*) FILTER (actual = class AND predicted = class) AS hits,
               avg((actual = predicted)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED})) GROUP BY {_GROUP}, class),
    classes AS (
        SELECT {_GROUP}, class::VARCHAR AS report_line, {_ratio_sql("hits", "called")} AS precision,
               {_ratio_sql("hits", "support")} AS recall, {_ratio_sql("2 * hits", "called + support")} AS f1,
               support, accuracy
        FROM counted WHERE support + called > 0)
    SELECT * FROM classes
    UNION ALL
    SELECT {_GROUP}, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {_GROUP}
    UNION ALL
    SELECT {_GROUP}, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {_GROUP}"""

_THRESHOLDS = f"""
    SELECT DISTINCT {_GROUP}, probability AS threshold,
           (sum(actual) OVER flagged)::BIGINT AS tp, (sum(1 - actual) OVER flagged)::BIGINT AS fp,
           sum(actual) OVER whole AS positives, sum(1 - actual) OVER whole AS negatives
    FROM ({_LABELLED}) WHERE probability IS NOT NULL
    WINDOW whole AS (PARTITION BY {_GROUP}), flagged AS (PARTITION BY {_GROUP} ORDER BY probability DESC)"""

SCORE_ROC_CURVE = f"""
    SELECT {_GROUP}, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM ({_THRESHOLDS})"""

SCORE_PRECISION_RECALL_CURVE = f"""
    SELECT {_GROUP}, threshold, tp + fp AS n_flagged, tp, tp / (tp + fp) AS precision,
           {_ratio_sql("tp", "positives")} AS recall, 2 * tp / (tp + fp + positives) AS f1
    FROM ({_THRESHOLDS})"""

SCORE_FOLD_AVERAGES = f"""
    SELECT run_id, model_name, count(*) AS n_folds, avg(accuracy) AS accuracy, avg(precision) AS precision,
           avg(recall) AS recall, avg(f1) AS f1, avg(loss) AS loss, avg(roc_auc) AS roc_auc,
           round_even(avg(tp), 0)::BIGINT AS mean_tp, round_even(avg(fp), 0)::BIGINT AS mean_fp,
           round_even(avg(fn), 0)::BIGINT AS mean_fn, round_even(avg(tn), 0)::BIGINT AS mean_tn
    FROM ({_metrics_with_auc_sql(f"{_GROUP}, fold")}) WHERE split_name = 'cv' AND fold IS NOT NULL
    GROUP BY run_id, model_name"""

SCORE_MODEL_COMPARISON = f"""
    WITH splits AS (
        SELECT run_id, model_name,
               max(accuracy) FILTER (split_name = 'validation') AS validation_accuracy,
               max(accuracy) FILTER (split_name = 'test') AS test_accuracy,
               max(roc_auc) FILTER (split_name = 'validation') AS validation_auc,
               max(roc_auc) FILTER (split_name = 'test') AS test_auc
        FROM ({_metrics_with_auc_sql(_GROUP)}) GROUP BY run_id, model_name)
    SELECT run_id, model_name, folds.accuracy AS cv_accuracy, splits.* EXCLUDE (run_id, model_name),
           validation_auc IS NOT NULL AND row_number() OVER (
               PARTITION BY run_id ORDER BY round(validation_auc, 12) DESC NULLS LAST, model_name) = 1 AS is_best
    FROM splits LEFT JOIN ({SCORE_FOLD_AVERAGES}) folds USING (run_id, model_name)"""

SCORE_ERRORS = f"""
    SELECT {_GROUP}, fold, example_id, if(predicted = 1, 'false_positive', 'false_negative') AS error_type,
           if(predicted = 1, probability, 1 - probability) AS confidence,
           count(DISTINCT model_name) OVER (PARTITION BY run_id, split_name, example_id) AS n_models_wrong
    FROM score_log WHERE actual <> predicted"""

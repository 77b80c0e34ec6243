"""DuckDB reference query for the daily metrics table after the full prediction log has been processed."""

DAILY_SCORE_METRICS = """
    SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT run_id, model_name, split_name, make_timestamp(epoch_us(logged_at))::DATE AS log_date,
                 count(*) - count(actual) AS n_unlabelled,
                 count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
                 count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
                 count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
                 count(*) FILTER (actual = 0 AND predicted = 0) AS tn
          FROM score_log GROUP BY ALL)"""

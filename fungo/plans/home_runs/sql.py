"""Reference DuckDB SQL for the batted-ball encodings and the deterministic results derived from them.

These statements document what the queries return and let the tests check them on small data.
"""

from fungo.plans.home_runs.features import (
    CONTACT_FEATURES,
    LABEL_ENCODED_COLUMNS,
    TARGET_ENCODED_COLUMNS,
)
from fungo.sources.schemas import BALL_FEATURES

_BALLS = "SELECT 'train' AS split_name, * FROM balls_train UNION ALL SELECT 'test', * FROM balls_test"


def _category_stats_sql(columns: list[str]) -> str:
    return f"""
        SELECT name AS column_name, value AS category, count(*) FILTER (split_name = 'train') AS n_train,
               count(*) FILTER (split_name = 'test') AS n_test,
               count(*) FILTER (split_name = 'train' AND is_hr = 1) AS n_home_runs
        FROM (UNPIVOT ({_BALLS}) ON {", ".join(columns)}) GROUP BY ALL"""


BALL_LABEL_CODES = f"""
    SELECT column_name, category, (rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           n_train, n_test
    FROM ({_category_stats_sql(LABEL_ENCODED_COLUMNS)})"""

BALL_TARGET_CODES = f"""
    SELECT column_name, category, n_train, n_home_runs,
           if(n_train = 0, prior, trust * n_home_runs / n_train + (1 - trust) * prior) AS encoded
    FROM (SELECT *, 1 / (1 + exp((20 - n_train) / 10)) AS trust, (SELECT avg(is_hr) FROM balls_train) AS prior
          FROM ({_category_stats_sql(TARGET_ENCODED_COLUMNS)}))"""


def _encoded_feature_sql(name: str) -> str:
    where_clause = f"WHERE column_name = '{name}' AND category = b.{name}"
    if name in TARGET_ENCODED_COLUMNS:
        return f"(SELECT encoded FROM rates {where_clause})"
    return (
        f"(SELECT code FROM ranks {where_clause})"
        if name in LABEL_ENCODED_COLUMNS
        else name
    )


BALL_ENCODED_FEATURES = f"""
    WITH ranks AS MATERIALIZED ({BALL_LABEL_CODES}), rates AS MATERIALIZED ({BALL_TARGET_CODES})
    SELECT split_name, uid, is_hr, {", ".join(f"{_encoded_feature_sql(name)}::DOUBLE AS {name}" for name in BALL_FEATURES)}
    FROM ({_BALLS}) b"""

BALL_ONE_HOT = f"""
    SELECT split_name, uid, list_position(clubs, home_team) - 1 AS home_team_slot,
           (len(clubs) + list_position(types, pitch_type) - 1)::INT AS pitch_type_slot,
           (len(clubs) + len(types))::INT AS n_slots
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT home_team)) FROM balls_train) AS clubs,
                 (SELECT list_sort(list(DISTINCT pitch_type)) FROM balls_train) AS types
          FROM ({_BALLS}))"""


def _robust_scale_sql(name: str) -> str:
    q1, median, q3 = (
        f"quantile_cont({name}, {quantile}) FILTER (split_name = 'train') OVER ()"
        for quantile in (0.25, 0.5, 0.75)
    )
    return f"({name} - {median}) / if({q3} - {q1} < 1e-12, 1, {q3} - {q1}) AS {name}"


BALL_ROBUST_SCALING = f"""
    SELECT split_name, uid, is_hr, {", ".join(map(_robust_scale_sql, BALL_FEATURES))} FROM ({BALL_ENCODED_FEATURES})"""

_TRAINING_CELLS = f"""
    UNPIVOT (SELECT * FROM ({BALL_ENCODED_FEATURES}) WHERE split_name = 'train') ON {", ".join(BALL_FEATURES)}"""

BALL_TARGET_CORRELATIONS = f"""
    SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature))::INT AS correlation_rank
    FROM (SELECT name AS feature, nullif(corr(value, is_hr), 'nan') AS correlation
          FROM ({_TRAINING_CELLS}) GROUP BY name)"""

BALL_CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED (
        SELECT uid, name, value FROM ({_TRAINING_CELLS}) UNION ALL SELECT uid, 'is_hr', is_hr FROM balls_train)
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
           nullif(corr(a.value, b.value), 'nan') AS correlation
    FROM cells a JOIN cells b USING (uid) GROUP BY ALL"""

BALL_COLLINEAR_FEATURES = f"""
    WITH cells AS MATERIALIZED (SELECT * FROM ({_TRAINING_CELLS}) WHERE name NOT IN {tuple(CONTACT_FEATURES)}),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY round(abs(target_correlation), 9) DESC, name) AS place
        FROM (SELECT name, coalesce(nullif(corr(value, is_hr), 'nan'), 0) AS target_correlation
              FROM cells GROUP BY name)),
    alike AS (
        SELECT a.name, b.name AS other FROM cells a JOIN cells b USING (uid)
        GROUP BY ALL HAVING round(abs(nullif(corr(a.value, b.value), 'nan')), 9) >= 0.9)
    SELECT own.name AS feature, own.target_correlation, count(rival.name) > 0 AS is_dropped,
           arg_min(rival.name, rival.place) AS dropped_for
    FROM ranked own LEFT JOIN alike USING (name)
    LEFT JOIN ranked rival ON rival.name = alike.other AND rival.place < own.place
    GROUP BY ALL"""

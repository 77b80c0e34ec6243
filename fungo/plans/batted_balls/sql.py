"""DuckDB reference SQL for the batted-ball build and profiling queries.

These statements document the expected query results, and the tests compare against them on small datasets.
"""

from fungo.plans.batted_balls.feed import EXCLUDED_EVENTS, IN_PLAY_DESCRIPTIONS
from fungo.sources.schemas import (
    BALL_CATEGORIES,
    BALL_FEATURES,
    BASES,
    PITCH_METRICS,
    TABLES,
)

_IN_PLAY = f"description IN {tuple(IN_PLAY_DESCRIPTIONS)} AND coalesce(events, '') NOT IN {tuple(EXCLUDED_EVENTS)}"
_LOADED = f"{_IN_PLAY} AND hc_x IS NOT NULL AND hc_y IS NOT NULL"
_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in [*BALL_CATEGORIES, *PITCH_METRICS]
)

CONFORMED_BATTED_BALLS = f"""
    SELECT game_pk AS uid,
           {", ".join(f"{name} IS NOT NULL AS {name}" if name in BASES else name for name in BALL_FEATURES)},
           if(events = 'home_run', 1, 0)::BIGINT AS is_hr, year(game_date)::INT AS season
    FROM pitch_feed WHERE {_LOADED}"""

BATTED_BALL_BUILD = f"""
    SELECT * REPLACE (
        row_number() OVER (ORDER BY season, uid, at_bat_number, pitch_number, {", ".join(BALL_FEATURES)}, is_hr) - 1
        AS uid)
    FROM ({CONFORMED_BATTED_BALLS}) WHERE season BETWEEN 2018 AND 2023 AND {_COMPLETE}"""

BATTED_BALL_MONTHLY_LOAD = f"""
    SELECT month::DATE AS month_start, count(game_date) AS n_pitches, count(*) FILTER ({_IN_PLAY}) AS n_in_play,
           count(*) FILTER ({_LOADED}) AS n_loaded, count(*) FILTER ({_LOADED} AND {_COMPLETE}) AS n_complete,
           count(*) FILTER ({_LOADED} AND events = 'home_run') AS n_home_runs,
           n_complete / nullif(n_loaded, 0) AS kept_share
    FROM range(DATE '2018-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months(month)
    LEFT JOIN pitch_feed ON date_trunc('month', game_date) = month
    GROUP BY month"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(*) - count({field.name}) AS n_missing, count({field.name}) AS n_present,
               count(DISTINCT {field.name}) AS n_distinct
        FROM {table}"""
    for table in ("pitch_feed", "balls_train", "balls_test")
    for field in TABLES[table]
)

COLUMN_PROFILE = f"""
    SELECT table_name, column_name, data_type, (count(*) OVER (PARTITION BY table_name, data_type))::INT AS n_same_type,
           n_missing, n_present, n_distinct
    FROM ({_COLUMN_COUNTS})"""

PITCH_CORRELATION_MATRIX = f"""
    WITH cells AS MATERIALIZED (
        SELECT pitch, unnest({PITCH_METRICS}) AS name, unnest([{", ".join(PITCH_METRICS)}]) AS value
        FROM (SELECT *, row_number() OVER () AS pitch FROM pitch_feed))
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
           nullif(corr(a.value, b.value), 'nan') AS correlation
    FROM cells a JOIN cells b USING (pitch) GROUP BY ALL"""

LAUNCH_HISTOGRAMS = """
    WITH cells AS (UNPIVOT (SELECT is_hr, launch_speed, launch_angle FROM balls_train) ON launch_speed, launch_angle),
    ranges AS (
        SELECT name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
        FROM cells GROUP BY name),
    bins AS (SELECT *, unnest([0, 1]) AS class FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges))
    SELECT bins.name AS feature, bin::INT AS bin_no, class::BIGINT AS is_hr, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
           lo + bin * (hi - lo) / 30 AS bin_high, count(value) AS n_balls
    FROM bins LEFT JOIN cells ON cells.name = bins.name AND cells.is_hr = class
         AND bin = least(30, 1 + floor(30 * (value - lo) / (hi - lo) + 1e-9))
    GROUP BY ALL"""

BALL_CLASS_WEIGHTS = """
    SELECT is_hr, n_balls, n_balls / sum(n_balls) OVER () AS class_share,
           sum(n_balls) OVER () / (count(*) OVER () * n_balls) AS balanced_weight,
           sum(n_balls * (1 - is_hr)) OVER () / n_balls AS ratio_weight
    FROM (SELECT is_hr, count(*) AS n_balls FROM balls_train GROUP BY is_hr)"""

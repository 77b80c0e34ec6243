"""Reference DuckDB SQL for cleaning, splitting and scaling the feature file.

These statements document the expected query results and let the tests verify them on small datasets.
"""

from fungo.plans.wins.cleaning import DERIVED_FEATURES, WIN_FEATURES
from fungo.sources.schemas import TEAM_METRICS


def _format_columns(columns: list[str], template: str) -> str:
    return ", ".join(template.format(column) for column in columns)


_DATED = """
    SELECT * REPLACE (
        if(regexp_full_match(game_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), try_strptime(game_date, '%d-%m-%Y')::DATE, NULL)
        AS game_date)
    FROM win_stats"""

_CLUB = "if(coalesce({0}, '') IN ('unknown', 'none', ''), 'missing', {0}) AS {0}"
_FILLED = "coalesce(nullif({0}, -1), median(nullif({0}, -1)::DOUBLE) OVER ()) AS {0}"

WIN_STATS_CLEAN = f"""
    SELECT row_id, game_date, {_FILLED.format("game_year")}, {_format_columns(["off_team", "def_team"], _CLUB)},
           {_format_columns([*TEAM_METRICS, "runs_scored"], _FILLED)}, win
    FROM (SELECT *, year(game_date) AS game_year FROM ({_DATED}))"""

_EXTENDED = f"""
    SELECT *, bat_avg - bat_avg_week AS team_diff_avg, obp - obp_week AS team_diff_obp,
           slg - slg_week AS team_diff_slg, war - war_week AS team_diff_war,
           wrc_plus - wrc_plus_week AS team_diff_wrc, total_runs / nullif(era + 0.1, 0) AS runs_to_era_ratio,
           bat_avg_top5 * obp_top5 * slg_top5 AS recent_performance,
           opp_k9 / nullif(opp_bb9 + 0.1, 0) AS pitching_quality, abs(war - opp_war) AS teams_war_diff
    FROM ({WIN_STATS_CLEAN})"""

WIN_DERIVED_FEATURES = (
    f"SELECT row_id, {', '.join(DERIVED_FEATURES)} FROM ({_EXTENDED})"
)

WIN_CHRONOLOGICAL_SPLIT = f"""
    SELECT row_id, game_date, seq_no,
           CASE WHEN seq_no <= 70 * n // 100 THEN 'train'
                WHEN seq_no <= 70 * n // 100 + 15 * n // 100 THEN 'validation' ELSE 'test' END AS split_name
    FROM (SELECT *, row_number() OVER (ORDER BY game_date NULLS LAST, row_id) AS seq_no, count(*) OVER () AS n
          FROM ({_DATED}))"""

WIN_YEAR_SPLIT = f"""
    WITH years AS (SELECT row_id, game_year FROM ({WIN_STATS_CLEAN})),
    by_year AS (
        SELECT row_id, 'train' AS split_name FROM years WHERE game_year BETWEEN 2000 AND 2020
        UNION ALL SELECT row_id, 'validation' FROM years WHERE game_year BETWEEN 2021 AND 2022
        UNION ALL SELECT row_id, 'test' FROM years WHERE game_year BETWEEN 2022 AND 2024)
    SELECT *, 'year' AS split_rule FROM by_year WHERE (SELECT count(DISTINCT split_name) FROM by_year) = 3
    UNION ALL
    SELECT row_id, split_name, 'chronological' FROM ({WIN_CHRONOLOGICAL_SPLIT})
    WHERE (SELECT count(DISTINCT split_name) FROM by_year) < 3"""


def _in_split_sql(split_name: str) -> str:
    return f"row_id IN (SELECT row_id FROM ({WIN_YEAR_SPLIT}) WHERE split_name = '{split_name}')"


WIN_SPLIT_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS split_name, count(*) AS n_rows, count(*) - count(game_date) AS n_undated,
               count(*) FILTER (win = 1) AS n_wins, min(game_date) AS first_date, max(game_date) AS last_date,
               count(*) / nullif((SELECT count(*) FROM win_stats), 0) AS row_share, avg(win) AS win_share,
               count(*) < 10 AS too_small
        FROM ({_DATED}) WHERE {"true" if name == "all" else _in_split_sql(name)}"""
    for name in ("all", "train", "validation", "test")
)

_GAMES = f"SELECT *, {_in_split_sql('train')} AS in_train FROM ({_EXTENDED})"
_TRAINING_FILLED = "coalesce({0}, median({0}) FILTER (in_train) OVER (), 0) AS {0}"
_STANDARDISED = """
    ({0} - avg({0}) FILTER (in_train) OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (in_train) OVER (), 0), 1) AS {0}"""

WIN_STANDARDIZED_FEATURES = f"""
    SELECT row_id, win, {_format_columns(WIN_FEATURES, _STANDARDISED)}
    FROM (SELECT row_id, win, in_train, {_format_columns(WIN_FEATURES, _TRAINING_FILLED)} FROM ({_GAMES}))"""

WIN_TEAM_ONE_HOT = f"""
    WITH games AS ({_GAMES}),
    clubs AS (
        SELECT list_sort(list(DISTINCT off_team)) AS batting, list_sort(list(DISTINCT def_team)) AS fielding
        FROM games WHERE in_train)
    SELECT row_id, list_position((SELECT batting FROM clubs), off_team) - 1 AS off_slot,
           list_position((SELECT fielding FROM clubs), def_team) - 1
               + (SELECT len(batting)::INT FROM clubs) AS def_slot,
           (SELECT (len(batting) + len(fielding))::INT FROM clubs) AS n_slots
    FROM games"""

WIN_TOP_CORRELATIONS = f"""
    WITH cells AS (
        UNPIVOT (SELECT row_id, win AS label, game_year, runs_scored, {", ".join(WIN_FEATURES)}, win::DOUBLE AS win
                 FROM ({_EXTENDED}))
        ON COLUMNS(* EXCLUDE (row_id, label))),
    strengths AS (SELECT name, abs(corr(value, label)) AS strength FROM cells GROUP BY name),
    kept AS (
        (SELECT * FROM strengths WHERE name <> 'win' AND isfinite(strength)
         ORDER BY round(strength, 9) DESC, name LIMIT 20)
        UNION ALL SELECT 'win', -1),
    ranked AS (
        SELECT * FROM cells
        JOIN (SELECT name, row_number() OVER (ORDER BY round(strength, 9) DESC, name)::INT AS place FROM kept)
        USING (name))
    SELECT a.name AS feature_a, b.name AS feature_b, a.place AS rank_a, b.place AS rank_b,
           nullif(corr(a.value, b.value), 'nan') AS correlation
    FROM ranked a JOIN ranked b USING (row_id) GROUP BY ALL"""

_READING = (
    "list_filter(features, lambda entry: entry.feature = '{0}')[-1].reading AS {0}"
)
_IGNORED = f"list_filter(features, lambda entry: coalesce(entry.feature, '') NOT IN {tuple(WIN_FEATURES)})"

WIN_REQUEST_COMPLETION = f"""
    WITH medians AS MATERIALIZED (SELECT {_format_columns(WIN_FEATURES, "median({0}) AS {0}")} FROM ({_GAMES}) WHERE in_train)
    SELECT request_id, list_count([{_format_columns(WIN_FEATURES, "r.{0}")}])::INT AS n_supplied,
           coalesce(len({_IGNORED}), 0)::INT AS n_ignored,
           {_format_columns(WIN_FEATURES, "coalesce(r.{0}, (SELECT m.{0} FROM medians m), 0) AS {0}")}
    FROM (SELECT request_id, features, {_format_columns(WIN_FEATURES, _READING)} FROM win_requests) r"""

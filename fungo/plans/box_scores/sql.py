"""Reference DuckDB SQL for the box-score queries, using range joins that rescan history for every game.

These statements document the expected results and let the tests validate the queries on small datasets.
"""

from fungo.sources.schemas import BATTING_COUNTERS, METRIC_DECIMALS, PITCHING_COUNTERS


def _parse_date_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN try_strptime({text}, '%Y%m%d')::DATE END"


def _sums_sql(counters: list[str], table: str) -> str:
    return ", ".join(
        f"coalesce(sum({table}.{name}), 0)::BIGINT AS {name}" for name in counters
    )


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator}) ELSE 0 END"


def _batting_rates_sql(suffix: str = "") -> str:
    return f"""
        {_ratio_sql("b_h", "b_ab")} AS bat_avg{suffix},
        {_ratio_sql("b_h + b_w + b_hbp", "b_ab + b_w + b_hbp + b_sf")} AS obp{suffix},
        {_ratio_sql("b_h + b_d + 2 * b_t + 3 * b_hr", "b_ab")} AS slg{suffix},
        {_ratio_sql("b_k", "b_pa")} AS k_pct{suffix},
        {_ratio_sql("b_w", "b_pa")} AS bb_pct{suffix}"""


def _per_nine_sql(counter: str) -> str:
    return _ratio_sql(f"27 * sum(p.{counter})", "sum(p.p_ipouts)")


def _round_sql(name: str, decimals: int) -> str:
    scale = 10**decimals
    floored = f"floor({name} * {scale})"
    rounded = f"if(abs({name} - ({floored} + 0.5) / {scale}) <= 1e-9, {floored} + abs({floored} % 2), round({name} * {scale}))"
    return f"({rounded} / {scale} + 0)::{'DOUBLE' if decimals else 'BIGINT'} AS {name}"


TEAM_GAME_BATTING = f"""
    SELECT gid, team, min(opp) AS opp, min({_parse_date_sql("date_x")}) AS game_date, min(win) AS win,
           count(*) AS n_lines, {_sums_sql(BATTING_COUNTERS, "l")}
    FROM batting_lines l WHERE gid IS NOT NULL AND team IS NOT NULL GROUP BY gid, team"""

TEAM_GAME_PITCHING = f"""
    SELECT gid, team, min(opp) AS opp, min({_parse_date_sql("date_p")}) AS game_date,
           count(*) AS n_lines, {_sums_sql(PITCHING_COUNTERS, "l")}
    FROM pitching_lines l WHERE gid IS NOT NULL AND team IS NOT NULL GROUP BY gid, team"""

LEAGUE_AVERAGES = f"""
    SELECT *, {_ratio_sql("b_h", "b_ab")} AS league_avg, {_ratio_sql("b_r", "b_pa")} AS runs_per_pa
    FROM (SELECT count(DISTINCT gid) AS n_games, count(*) AS n_sides, {_sums_sql(["b_h", "b_ab", "b_r", "b_pa"], "s")}
          FROM ({TEAM_GAME_BATTING}) s)"""

GAME_COMPLETENESS = f"""
    SELECT gid, min(game_date) AS first_date, count(*) AS n_sides, count(game_date) AS n_dated_sides,
           count(*) = 2 AS is_complete, if(count(*) = 2, count(game_date), 0) AS n_feature_rows
    FROM ({TEAM_GAME_BATTING}) GROUP BY gid"""

BOX_SCORE_MERGE = """
    SELECT l.* EXCLUDE (loaded_at), date_g AS date_y, season, visteam, hometeam, site, daynight, attendance,
           g.gid IS NOT NULL AS has_game_info
    FROM batting_lines l LEFT JOIN game_info g ON l.gid = g.gid"""

_GAMES = f"SELECT * FROM ({TEAM_GAME_BATTING}) WHERE game_date IS NOT NULL"
_UP_TO_GAME = "p.game_date <= g.game_date"
_BEFORE_GAME = "p.game_date < g.game_date"
_SAME_WEEK = "date_trunc('week', p.game_date) = date_trunc('week', g.game_date)"


def _team_batting_sql(date_predicate: str) -> str:
    return f"""
        SELECT g.gid, g.team, g.game_date, count(p.gid) AS games, {_sums_sql(BATTING_COUNTERS, "p")}
        FROM ({_GAMES}) g LEFT JOIN ({_GAMES}) p ON p.team = g.team AND {date_predicate}
        GROUP BY g.gid, g.team, g.game_date"""


def _opponent_pitching_sql(date_predicate: str) -> str:
    return f"""
        SELECT g.gid, g.team, g.opp, g.game_date, {_per_nine_sql("p_er")} AS era, {_per_nine_sql("p_k")} AS opp_k9,
               {_per_nine_sql("p_hr")} AS opp_hr9, {_per_nine_sql("p_w")} AS opp_bb9
        FROM ({_GAMES}) g LEFT JOIN ({TEAM_GAME_PITCHING}) p ON p.team = g.opp AND {date_predicate}
        GROUP BY g.gid, g.team, g.opp, g.game_date"""


TEAM_OFFENSE_TO_DATE = f"""
    SELECT gid, team, game_date, games AS total_games, b_r AS total_runs, b_rbi AS rbis, {_batting_rates_sql()}
    FROM ({_team_batting_sql(_UP_TO_GAME)})"""

_WEIGHTED_BASES = "0.69 * b_w + 0.72 * b_hbp + 0.89 * (b_h - b_d - b_t - b_hr) + 1.27 * b_d + 1.62 * b_t + 2.10 * b_hr"

TEAM_VALUE_TO_DATE = f"""
    SELECT gid, team, game_date, woba, {_ratio_sql("100 * woba", "league")} AS wrc_plus, bsr,
           (1.15 * (woba - league) * b_pa + bsr + 20 * games / 162) / 10 AS war
    FROM (SELECT *, {_ratio_sql(_WEIGHTED_BASES, "b_ab + b_w + b_sf + b_hbp")} AS woba,
                 0.2::DOUBLE * b_sb - 0.4::DOUBLE * b_cs AS bsr,
                 (SELECT league_avg FROM ({LEAGUE_AVERAGES})) AS league
          FROM ({_team_batting_sql(_UP_TO_GAME)}))"""

TEAM_WEEK_BATTING = f"""
    SELECT team, week_start, week_games, {_batting_rates_sql("_week")}
    FROM (SELECT team, date_trunc('week', game_date)::DATE AS week_start, count(*) AS week_games,
                 {_sums_sql(BATTING_COUNTERS, "g")}
          FROM ({_GAMES}) g GROUP BY 1, 2)"""

OPPONENT_PITCHING_TO_DATE = f"""
    SELECT *, if(era > 0, (100 - era) / 100, 0) AS opp_war FROM ({_opponent_pitching_sql(_UP_TO_GAME)})"""

OPPONENT_WEEK_PITCHING = f"""
    SELECT gid, team, opp, date_trunc('week', game_date)::DATE AS week_start,
           era AS era_week, opp_k9 AS opp_k9_week, opp_bb9 AS opp_bb9_week
    FROM ({_opponent_pitching_sql(_SAME_WEEK)})"""

PREGAME_FEATURES = f"""
    SELECT gid, team, g.game_date, b.games AS prior_games, b.bat_avg, b.obp, b.slg, p.era, p.opp_k9, p.opp_bb9,
           {_ratio_sql("bw.b_h", "bw.b_ab")} AS bat_avg_week, pw.era AS era_week, if(g.win = 1, 1, 0)::BIGINT AS win
    FROM ({_GAMES}) g
    JOIN (SELECT *, {_batting_rates_sql()} FROM ({_team_batting_sql(_BEFORE_GAME)})) b USING (gid, team)
    JOIN ({_team_batting_sql(f"{_BEFORE_GAME} AND {_SAME_WEEK}")}) bw USING (gid, team)
    JOIN ({_opponent_pitching_sql(_BEFORE_GAME)}) p USING (gid, team)
    JOIN ({_opponent_pitching_sql(f"{_BEFORE_GAME} AND {_SAME_WEEK}")}) pw USING (gid, team)"""

_BATTER_LINES = f"""
    SELECT *, {_parse_date_sql("date_x")} AS game_date, if(b_ab = 0, 1, b_ab) AS at_bats
    FROM batting_lines WHERE b_pa > 0 AND team IS NOT NULL AND game_date IS NOT NULL"""
_CLUB_DAYS = f"SELECT DISTINCT team, game_date FROM ({_GAMES})"


def _batter_stats_sql(dates_sql: str, batter_predicate: str) -> str:
    return f"""
        SELECT *, obp + slg AS ops
        FROM (SELECT g.team, p.id, g.game_date, count(*) AS n_lines,
                     {_sums_sql(["b_pa", "b_ab", "b_k", "b_w", "b_h", "b_hr"], "p")},
                     avg(p.b_h / at_bats) AS bat_avg,
                     avg((p.b_h + p.b_w + b_hbp) / nullif(p.b_ab + p.b_w + b_hbp + b_sf, 0)) AS obp,
                     avg((p.b_h + b_d + 2 * b_t + 3 * p.b_hr) / at_bats) AS slg
              FROM ({dates_sql}) g JOIN ({_BATTER_LINES}) p ON p.team = g.team AND {batter_predicate} AND {_UP_TO_GAME}
              GROUP BY g.team, p.id, g.game_date)"""


PLAYER_BATTING_TO_DATE = _batter_stats_sql(
    f"SELECT DISTINCT team, id, game_date FROM ({_BATTER_LINES})", "p.id = g.id"
)

_LEADERS = f"""
    SELECT *, row_number() OVER (PARTITION BY team, game_date ORDER BY round(ops, 9) DESC NULLS LAST, id) AS place
    FROM ({_batter_stats_sql(_CLUB_DAYS, "p.id IS NOT NULL")}) QUALIFY place <= 5"""

BEST_BATTERS_TO_DATE = (
    f"SELECT team, game_date, place::INT AS ops_rank, id, ops FROM ({_LEADERS})"
)

BEST_BATTER_RATES = f"""
    SELECT team, game_date, c.n_lines,
           if(c.n_lines < 5, 0, avg(bat_avg)) AS bat_avg_top5,
           if(c.n_lines < 5, 0, avg(obp)) AS obp_top5,
           if(c.n_lines < 5, 0, avg(slg)) AS slg_top5,
           if(c.n_lines < 5, 0, {_ratio_sql("sum(b_k)", "sum(b_pa)")}) AS k_pct_top5,
           if(c.n_lines < 5, 0, {_ratio_sql("sum(b_w)", "sum(b_pa)")}) AS bb_pct_top5
    FROM (SELECT g.team, g.game_date, count(p.team) AS n_lines
          FROM ({_CLUB_DAYS}) g LEFT JOIN ({_BATTER_LINES}) p ON p.team = g.team AND {_UP_TO_GAME}
          GROUP BY g.team, g.game_date) c
    LEFT JOIN ({_LEADERS}) USING (team, game_date)
    GROUP BY team, game_date, c.n_lines"""

TEAM_GAME_FEATURES = f"""
    WITH unrounded AS (
        SELECT gid, team, g.opp, g.game_date AS day, g.b_r, g.win,
               o.* EXCLUDE (gid, team, game_date), wrc_plus, bsr, war, era, opp_k9, opp_hr9, opp_bb9, opp_war,
               era_week, opp_k9_week, opp_bb9_week,
               w.* EXCLUDE (team, week_start), r.* EXCLUDE (team, game_date),
               if(r.n_lines < 5, 0, 0.1 * war) AS war_top5,
               if(r.n_lines < 5, 0, 1.1 * wrc_plus) AS wrc_plus_top5,
               if(r.n_lines < 5, 0, 0.9 * opp_k9) AS opp_k9_top5,
               if(r.n_lines < 5, 0, 0.9 * opp_bb9) AS opp_bb9_top5,
               if(r.n_lines < 5, 0, 1.6 * era) AS era_top5,
               if(r.n_lines < 5, 0, 0.05 * opp_war) AS opp_war_top5,
               0.9 * wrc_plus AS wrc_plus_week,
               war * week_games / total_games AS war_week,
               opp_war * week_games / total_games AS opp_war_week
        FROM ({_GAMES}) g
        JOIN ({BEST_BATTER_RATES}) r USING (team, game_date)
        JOIN ({TEAM_OFFENSE_TO_DATE}) o USING (gid, team)
        JOIN ({TEAM_VALUE_TO_DATE}) USING (gid, team)
        JOIN ({OPPONENT_PITCHING_TO_DATE}) USING (gid, team)
        JOIN ({OPPONENT_WEEK_PITCHING}) USING (gid, team)
        JOIN ({TEAM_WEEK_BATTING}) w USING (team, week_start)
        WHERE gid IN (SELECT gid FROM ({GAME_COMPLETENESS}) WHERE is_complete))
    SELECT gid, strftime(day, '%d-%m-%Y') AS game_date, team AS off_team, opp AS def_team,
           {", ".join(_round_sql(name, decimals) for name, decimals in METRIC_DECIMALS.items())},
           b_r AS runs_scored, if(win = 1, 1, 0)::BIGINT AS win
    FROM unrounded"""

from datetime import date

import pytest

from fungo.plans.box_scores import jobs, queries, sql
from fungo.plans.box_scores.refresh import FeatureStore, Reach
from fungo.plans.box_scores.summaries import summarise
from fungo.sources import schemas
from fungo.sources.keyed_table import KeyedTable
from fungo.sources.tables import load, write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_csv_folder,
    run_sql,
    get_query_names_with_sql,
    write_table,
)


def make_batting_line(gid, team, game_date, player="p1", **overrides):
    opponent = "BBB" if team == "AAA" else "AAA"
    line = {
        "gid": gid,
        "id": player,
        "team": team,
        "opp": opponent,
        "date_x": game_date,
        "win": int(team == "AAA"),
    }
    return (
        line
        | dict.fromkeys(schemas.BATTING_COUNTERS, 0)
        | {"b_pa": 4, "b_ab": 4, "b_h": 1}
        | overrides
    )


def make_game_batting_lines(gid, game_date, **overrides):
    return [
        make_batting_line(gid, "AAA", game_date, **overrides),
        make_batting_line(gid, "BBB", game_date, "q1"),
    ]


def make_pitching_line(gid, team, game_date, outs, earned_runs):
    return {
        "gid": gid,
        "team": team,
        "date_p": game_date,
        "p_ipouts": outs,
        "p_er": earned_runs,
        "p_k": 6,
        "p_w": 2,
        "p_hr": 1,
    }


OPENING_GAME_LINES = make_game_batting_lines(
    "opener",
    "20201230",
    b_pa=6,
    b_h=2,
    b_d=1,
    b_hr=1,
    b_w=1,
    b_sf=1,
    b_k=1,
    b_r=3,
    b_rbi=2,
    b_sb=3,
    b_cs=1,
)
EDGE_CASE_BATTING = [
    *OPENING_GAME_LINES,
    *make_game_batting_lines("double 1", "20210103", player="p2", b_ab=0, b_h=0, b_w=4),
    *make_game_batting_lines("double 2", "20210103", player="p3", b_h=None),
    *make_game_batting_lines("monday", "20210104", player=None),
    make_batting_line("monday", "AAA", "20210105", "resumed", b_h=4),
    *make_game_batting_lines("next", "20210106", player="p4", opp=None, win=None) * 2,
    *make_game_batting_lines("undated", "20210231", b_h=4),
    make_batting_line("one side", "AAA", "20210107", "p5", b_pa=0),
    *make_game_batting_lines("three sides", "20210108", player="p6"),
    make_batting_line("three sides", "aaa ", "20210108"),
    make_batting_line(None, "AAA", "20210109", "p7", b_hr=1),
    make_batting_line("no club", None, "20210109"),
    *make_game_batting_lines("years later", "20240501", player="p8"),
]
EDGE_CASE_PITCHING = [
    make_pitching_line("opener", "BBB", "20201230", 24, 3),
    make_pitching_line("opener", "AAA", "20201230", 0, 1),
    make_pitching_line("later that week", "BBB", "20210102", 27, 9),
    make_pitching_line("undated", "BBB", "", 27, 20),
    make_pitching_line("next", "AAA", "20210106", None, None),
]


def write_box_scores(data_dir, batting_lines, pitching_lines=EDGE_CASE_PITCHING):
    write_table(data_dir, "pitching_lines", pitching_lines)
    return write_table(data_dir, "batting_lines", batting_lines)


@pytest.mark.parametrize("name", get_query_names_with_sql(queries, sql))
def test_query_matches_sql(spark, small_tables, name):
    assert_matches_sql(spark, small_tables, queries, sql, name)


def test_builds_features_for_edge_case_games_from_merged_csv_files(spark, tmp_path):
    data_dir = write_box_scores(tmp_path, EDGE_CASE_BATTING)
    write_table(tmp_path, "game_info", [{"gid": "opener", "site": 'the "old", park'}])
    merged_path, pitching_path, output_path = (
        str(tmp_path / name) for name in ("merged", "pitching", "features")
    )
    jobs.merge_box_scores(
        spark,
        f"{data_dir}/batting_lines.parquet",
        f"{data_dir}/game_info.parquet",
        merged_path,
    )
    write_csv(
        load(spark, data_dir, "pitching_lines").withColumnRenamed("date_p", "date"),
        pitching_path,
    )

    features_df = jobs.build_features(spark, merged_path, pitching_path, output_path)
    assert_same_rows(features_df, run_sql(sql.TEAM_GAME_FEATURES, data_dir))
    assert read_csv_folder(tmp_path / "features").shape == (12, 43)

    rows_by_gid = {
        row.gid: row for row in features_df.where("off_team = 'AAA'").collect()
    }
    assert set(rows_by_gid) == {
        "opener",
        "double 1",
        "double 2",
        "monday",
        "next",
        "years later",
    }
    opener = rows_by_gid["opener"]
    assert (opener.game_date, opener.bat_avg, opener.obp, opener.slg, opener.bsr) == (
        "30-12-2020",
        0.5,
        0.5,
        1.5,
        0.2,
    )
    assert (opener.era, opener.opp_k9, opener.era_week, opener.opp_war) == (
        3.38,
        6.75,
        6.35,
        1.0,
    )
    assert (
        rows_by_gid["double 1"].total_games == rows_by_gid["double 2"].total_games == 3
    )
    assert (
        rows_by_gid["monday"].slg_top5
        == rows_by_gid["monday"].era_top5
        == 0
        < rows_by_gid["next"].slg_top5
    )


def test_null_batter_ids_are_counted_but_excluded_from_lineup(spark, tmp_path):
    null_id_lines = [
        make_batting_line(f"g{day}", "AAA", f"2021010{day}", None, b_h=4)
        for day in range(2, 7)
    ]
    null_hit_lines = [
        make_batting_line("g7", "AAA", "20210107", f"p{i}", b_h=None, b_k=1)
        for i in range(5)
    ]
    data_dir = write_box_scores(
        tmp_path,
        [
            make_batting_line("g1", "AAA", "20210101", b_pa=0),
            *null_id_lines,
            *null_hit_lines,
        ],
    )
    rates_df = (
        queries.best_batter_rates(spark, data_dir)
        .orderBy("game_date")
        .select("n_lines", "slg_top5", "k_pct_top5")
    )
    assert rates_df.collect() == [
        *((n_lines, 0, 0) for n_lines in range(5)),
        (5, None, 0),
        (10, None, 0.25),
    ]


def test_pregame_features_exclude_same_day_and_future_games(spark, tmp_path):
    def get_doubleheader_features(subdir, batting_lines):
        features_df = queries.pregame_features(
            spark, write_box_scores(tmp_path / subdir, batting_lines)
        )
        return features_df.where("gid = 'double 1' AND team = 'AAA'").first()

    row = get_doubleheader_features("all", EDGE_CASE_BATTING)
    assert row == get_doubleheader_features(
        "until then",
        [*OPENING_GAME_LINES, *make_game_batting_lines("double 1", "20210103", b_h=4)],
    )
    assert (row.game_date, row.prior_games, row.bat_avg_week) == (
        date(2021, 1, 3),
        1,
        0.5,
    )


def test_incremental_refresh_with_late_arriving_lines_matches_full_rebuild(
    spark, tmp_path
):
    initial_lines = [
        *OPENING_GAME_LINES,
        *make_game_batting_lines("spoiled", "20210104"),
        *make_game_batting_lines("moved", "20210111"),
        make_batting_line("completed", "AAA", "20210105"),
    ]
    late_lines = [
        make_batting_line("spoiled", "CCC", "20210104"),
        make_batting_line("moved", "AAA", "20201229"),
        make_batting_line("completed", "BBB", "20210105"),
    ]

    def create_input_dfs(batting_lines, pitching_lines):
        return create_df(spark, batting_lines, schemas.BATTING_LINES), create_df(
            spark, pitching_lines, schemas.PITCHING_LINES
        )

    store = FeatureStore(spark, str(tmp_path / "store"))
    store.apply("first", *create_input_dfs(initial_lines, EDGE_CASE_PITCHING))
    # A run interrupted after ingesting a load leaves the table unchanged; the next run completes the load.
    store.receive("late", *create_input_dfs(late_lines, []))
    assert_same_rows(
        store.read(),
        run_sql(
            sql.TEAM_GAME_FEATURES, write_box_scores(tmp_path / "first", initial_lines)
        ),
    )
    for _ in range(2):
        store.apply("late", *create_input_dfs(late_lines, []))
    assert store.table.version == 2
    assert {row.gid for row in store.read().collect()} == {
        "opener",
        "moved",
        "completed",
    }
    assert_same_rows(
        store.read(),
        run_sql(
            sql.TEAM_GAME_FEATURES,
            write_box_scores(tmp_path / "all", initial_lines + late_lines),
        ),
    )


def test_single_team_load_affects_only_that_team_and_matches_full_rebuild(
    spark, small_tables, tmp_path
):
    batting_df, pitching_df = (
        load(spark, small_tables, name) for name in ("batting_lines", "pitching_lines")
    )
    team = (
        batting_df.groupBy("team")
        .count()
        .orderBy("count", ascending=False)
        .take(2)[1]
        .team
    )
    is_late = f"team <=> '{team}' AND xxhash64(gid, id) % 3 = 0"
    early_dfs, late_dfs = (
        (batting_df.where(predicate), pitching_df.where(predicate))
        for predicate in (f"NOT ({is_late})", is_late)
    )

    refresh_scope = Reach.of(summarise(*late_dfs), summarise(batting_df, pitching_df))
    assert {row.team for row in refresh_scope.batting_history().collect()} == {team}

    store = FeatureStore(spark, str(tmp_path))
    store.apply("early", *early_dfs)
    store.apply("late", *late_dfs)
    assert_same_rows(store.read(), run_sql(sql.TEAM_GAME_FEATURES, small_tables))


def test_refresh_interrupted_between_table_writes_recovers_on_next_load(
    spark, tmp_path, monkeypatch
):
    loads = {
        "first": [*OPENING_GAME_LINES, *make_game_batting_lines("later", "20210111")],
        "undated": [make_batting_line("opener", "AAA", None)],
        "last": make_game_batting_lines("latest", "20210120"),
    }

    def apply_load(name, pitching_lines=()):
        input_dfs = create_df(spark, loads[name], schemas.BATTING_LINES), create_df(
            spark, list(pitching_lines), schemas.PITCHING_LINES
        )
        store.apply(name, *input_dfs)

    def interrupt(*_):
        raise InterruptedError

    store = FeatureStore(spark, str(tmp_path / "store"))
    apply_load("first", EDGE_CASE_PITCHING)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("fungo.plans.box_scores.refresh.revalued_days", interrupt)
        apply_load("undated")
    apply_load("last")
    expected = run_sql(
        sql.TEAM_GAME_FEATURES,
        write_box_scores(tmp_path / "all", sum(map(list, loads.values()), [])),
    )
    assert_same_rows(store.read(), expected)


def test_refresh_scales_shuffle_partitions_with_history_size_and_restores_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = []

    def record_partitions_and_interrupt(*_):
        partition_counts.append(int(spark.conf.get(config_key, None) or 0))
        raise InterruptedError

    monkeypatch.setattr("fungo.session._SMALL_TASK_BYTES", 1_000)
    monkeypatch.setattr(KeyedTable, "upsert", record_partitions_and_interrupt)
    input_dfs = create_df(spark, OPENING_GAME_LINES, schemas.BATTING_LINES), create_df(
        spark, [], schemas.PITCHING_LINES
    )
    with pytest.raises(InterruptedError):
        FeatureStore(spark, str(tmp_path)).apply("first", *input_dfs)
    assert (
        min(partition_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        and spark.conf.get(config_key, None) is None
    )

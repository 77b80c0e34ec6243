from csv import QUOTE_STRINGS
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from fungo.errors import DataError, SetupError
from fungo.session import run_concurrently
from fungo.sources import schemas, workspace
from fungo.sources.keyed_table import KeyedTable
from fungo.sources.landed_files import parse_lines
from fungo.sources.tables import load, read_input, create_small_df, write_csv
from tests.support import assert_same_rows


def test_csv_round_trips_and_rerun_overwrites_output(spark, tmp_path):
    texts = ["AAA ", " b", "", None, 'say "hi", twice', "back\\slash", "señal"]
    schema = "text STRING, whole BIGINT, real DOUBLE, flag BOOLEAN"
    df = create_small_df(
        spark,
        [(text, 2**40 + n, n * 1e-7 / 3, n % 2 == 0) for n, text in enumerate(texts)],
        schema,
    )
    write_csv(df.union(df), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_same_rows(read_input(spark, str(tmp_path), df.schema), df)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    spark.range(1).write.csv(str(tmp_path / "their table"))
    for target in (tmp_path, tmp_path / "notes.csv", tmp_path / "their table"):
        with pytest.raises(SetupError, match="no job output"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_read_input_resolves_columns_by_name_or_alias(spark, tmp_path):
    path = tmp_path / "stats.csv"
    path.write_text(
        "Unnamed: 0,Win?,AVG/5 Players,off_team,Total Games\n0,1,0.31,AAA,12.0\n1,0,unknown,BBB,\n"
    )
    stats_df = read_input(
        spark, str(path), schemas.WIN_STATS, optional=schemas.WIN_STATS.fieldNames()
    )
    assert stats_df.columns == ["off_team", "total_games", "bat_avg_top5", "win"]
    assert stats_df.collect() == [("AAA", 12, 0.31, 1), ("BBB", None, None, 0)]
    with pytest.raises(DataError, match="lacks the columns row_id, game_date"):
        read_input(spark, str(path), schemas.WIN_STATS)
    with pytest.raises(DataError, match="nothing at"):
        read_input(spark, str(tmp_path / "absent.csv"), schemas.WIN_STATS)


def test_read_input_logs_and_parses_multiline_fields(
    spark, medium_tables, tmp_path, caplog
):
    games_df = (
        load(spark, medium_tables, "game_info")
        .where("notes IS NOT NULL")
        .select("gid", "notes", "attendance")
    )
    assert games_df.where("contains(notes, '\\n')").count() > 0
    pd.DataFrame(games_df.toArrow().to_pylist()).to_csv(
        tmp_path / "games.csv", index=False, quoting=QUOTE_STRINGS
    )
    assert_same_rows(
        read_input(spark, str(tmp_path / "games.csv"), games_df.schema), games_df
    )
    assert "unmatched quote" in caplog.text


def test_read_input_handles_files_with_different_headers(spark, tmp_path):
    (tmp_path / "first [1] 100%.csv").write_text("a,b\n1,x\n")
    (tmp_path / "second.csv").write_text('b,extra,a\n"two\nlines",0,2\n')
    (tmp_path / "third.csv").write_text("a\n3\n")
    df = read_input(spark, str(tmp_path), StructType.fromDDL("a BIGINT, b STRING"))
    assert sorted(df.collect()) == [(1, "x"), (2, "two\nlines"), (3, None)]


def test_parse_lines_accepts_only_true_and_false_as_booleans(spark):
    texts = ["on_1b", "True", "False", "true", "1", "0"]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts, 1)]
    lines = create_small_df(
        spark, lines, "file_name STRING, line_no BIGINT, line_text STRING"
    )
    complete_df = parse_lines(lines, StructType.fromDDL("on_1b BOOLEAN")).where(
        "is_complete"
    )
    assert sorted(row.line_no for row in complete_df.collect()) == [2, 3]


def test_keyed_table_compacts_small_changes_without_full_rewrite(spark, tmp_path):
    df = spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS n")
    table = KeyedTable(spark, str(tmp_path), ["key"], df.schema, compact_every=3)
    table.upsert(df, 0)
    for version in range(1, 7):
        table.upsert(
            spark.sql(f"SELECT {version}L AS key, 0L AS n, {version == 1} AS _deleted"),
            version,
        )
    commit_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert commit_types == [
        "snapshot",
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
    ]
    assert table.read().selectExpr("count(*)", "count_if(n = 0)").first() == (99_999, 5)


def test_keyed_table_upserts_deletes_and_ignores_replays_and_uncommitted_writes(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        StructType.fromDDL("key STRING, n INT"),
        compact_every=2,
    )

    def upsert_and_read(version, *rows):
        table.upsert(
            create_small_df(spark, rows, "key STRING, n INT, _deleted BOOLEAN"), version
        )
        return dict(table.read().collect())

    assert table.read().count() == 0
    assert upsert_and_read(0, ("a", 1, False), ("b", 1, False)) == {"a": 1, "b": 1}
    assert upsert_and_read(1, ("a", 2, False), ("b", None, True)) == {"a": 2}
    assert upsert_and_read(1, ("a", 9, False)) == {"a": 2}
    assert upsert_and_read(2, ("c", 3, False)) == {"a": 2, "c": 3}
    assert len(table.read().inputFiles()) == len(
        list(tmp_path.glob("*2-snapshot-*/*.parquet"))
    )
    (tmp_path / f"{3:012d}-changes-{'0' * 32}").mkdir()
    assert table.version == 2
    assert upsert_and_read(3, ("b", 4, False)) == {"a": 2, "b": 4, "c": 3}


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda n: get_file_path(workspace.materialize(spark.range(n))), [3]
        ).values()
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_keeps_only_result_removes_intermediate_tables(spark):
    @workspace.keeps_only_result
    def double_ids(df):
        intermediate_dfs.append(workspace.materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    intermediate_dfs = []
    assert sorted(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_scratch_output_outlives_scratch_tables_but_not_enclosing_scope(spark):
    with workspace.scratch_scope(spark):
        with workspace.scratch_tables(spark):
            intermediate, output_path = workspace.materialize(
                spark.range(3)
            ), workspace.new_scratch_path(spark)
            intermediate.write.parquet(output_path)
        intermediate, output_path = (
            Path(urlparse(path).path)
            for path in (intermediate.inputFiles()[0], output_path)
        )
        assert output_path.exists() and not intermediate.exists()
    assert not output_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        workspace.get_shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session({}))

import csv
import math
from collections import Counter
from datetime import date

import pandas as pd
import pytest

from fungo.errors import DataError
from fungo.plans.batted_balls import build, files, monthly, queries, sql
from fungo.sources import schemas
from tests.support import (
    assert_matches_sql,
    create_df,
    to_pandas,
    read_csv_folder,
    read_table,
    get_query_names_with_sql,
)

COLUMNS = schemas.BATTED_BALLS.fieldNames()
PITCH = {
    **dict.fromkeys(schemas.PITCH_METRICS, 1),
    **dict.fromkeys(schemas.BALL_CATEGORIES, "x"),
    "game_pk": 2**33,
    "description": "hit_into_play",
}


@pytest.mark.parametrize("name", get_query_names_with_sql(queries, sql))
def test_query_matches_sql(spark, small_tables, name):
    assert_matches_sql(spark, small_tables, queries, sql, name)


def test_keeps_only_complete_balls_in_play_and_assigns_uids_in_play_order(
    spark, caplog
):
    leap_day = {"game_date": date(2020, 2, 29)}
    valid_rows = [
        {"game_date": date(2019, 12, 31), "on_1b": 77},
        leap_day | {"events": "Home_Run"},
        leap_day | {"events": "home_run"},
    ] * 2
    invalid_rows = [
        leap_day | override
        for override in (
            {"events": "sac_bunt"},
            {"description": "ball"},
            {"hc_x": None},
            {"stand": None},
        )
    ]
    pitches_df = create_df(
        spark,
        [
            PITCH | row
            for row in [*valid_rows, *invalid_rows, {"game_date": date(2017, 5, 1)}]
        ],
        schemas.PITCH_FEED,
    )
    balls_pdf = to_pandas(build.clean_batted_balls(pitches_df, 2019, 2021), "uid")
    assert balls_pdf.uid.tolist() == list(range(6)) and balls_pdf.is_hr.tolist() == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert (
        balls_pdf.on_1b.tolist() == [True] * 2 + [False] * 4
        and "Season 2021 has no" in caplog.text
    )


def test_build_rerun_overwrites_season_and_combined_files(
    spark, small_tables, tmp_path
):
    feed_path = f"{small_tables}/pitch_feed.parquet"
    season = (
        to_pandas(build.build_batted_balls(spark, feed_path, str(tmp_path)))
        .season.max()
        .item()
    )
    n_balls = build.build_batted_balls(
        spark, feed_path, str(tmp_path), season, season
    ).count()
    assert [path.name for path in tmp_path.glob("seasons/season=*")] == [
        f"season={season}"
    ]
    for name in ("seasons", "combined"):
        written_pdf = read_csv_folder(tmp_path / name)
        assert list(written_pdf.columns) == COLUMNS and sorted(written_pdf.uid) == list(
            range(n_balls)
        )


def test_monthly_load_retries_resumes_and_reloads_individual_months(spark, tmp_path):
    months = january, february, march = [date(2020, month, 1) for month in (1, 2, 3)]
    game_dates = [date(2020, 1, 31), date(2020, 2, 29), date(2020, 3, 1)]
    failing_months = {february}
    fetch_calls = []

    def fetch(requested_months):
        fetch_calls.append(list(requested_months))
        if failing_months & set(requested_months):
            raise OSError("outage made up for the test")
        return create_df(
            spark,
            [PITCH | {"game_date": game_date} for game_date in game_dates],
            schemas.PITCH_FEED,
        )

    def run_loader(**options):
        fetch_calls.clear()
        counts_df = monthly.MonthlyLoader(
            spark, fetch, str(tmp_path), retry_pause_seconds=0
        ).run(months, **options)
        return [row.n_loaded for row in counts_df.orderBy("month_start").collect()]

    assert run_loader() == [1, None, 1] and fetch_calls.count([february]) == 3
    failing_months.clear()
    assert run_loader() == [1, 1, 1] and fetch_calls == [[february]]
    game_dates[:] = [date(2020, 1, 5)] * 2
    assert run_loader(reload=[january, march]) == [2, 1, 0]
    assert [
        len(read_csv_folder(tmp_path / "balls" / f"month={month:%Y-%m}"))
        for month in months
    ] == [2, 1, 0]


def test_missing_feed_column_is_loaded_as_nulls(spark, tmp_path):
    pitches_pdf = pd.DataFrame([PITCH | {"game_date": "2018-04-01"}])
    pitches_pdf.drop(columns="spin_axis").to_csv(tmp_path / "feed.csv", index=False)
    counts_pdf = to_pandas(
        monthly.load_months(
            spark, str(tmp_path / "feed.csv"), str(tmp_path / "out"), 2018, 2018
        )
    )
    written_pdf = read_csv_folder(tmp_path / "out" / "balls")
    assert (counts_pdf.n_loaded.sum(), counts_pdf.n_complete.sum()) == (1, 0)
    assert (
        list(written_pdf.columns) == COLUMNS
        and written_pdf.spin_axis.isna().all()
        and written_pdf.uid[0] == 2**33
    )


def parse_reference_line(header, text):
    """Parse a CSV line into typed values, or return None if any value is missing or invalid."""
    cells = dict(
        reversed(list(zip(*(next(csv.reader([line])) for line in (header, text)))))
    )
    parsers = {
        schemas.WHOLE: int,
        schemas.REAL: float,
        schemas.FLAG: {"True": True, "False": False}.__getitem__,
        schemas.TEXT: str,
    }
    try:
        values = [
            parsers[field.dataType](cells[field.name]) for field in schemas.BATTED_BALLS
        ]
    except (KeyError, ValueError):
        return None
    return (
        None
        if "" in values
        or any(isinstance(v, float) and not math.isfinite(v) for v in values)
        else tuple(values)
    )


def test_landing_file_merge_and_quality_gate_match_reference_parser(
    spark, medium_tables
):
    lines = [
        tuple(row.values())
        for row in read_table(medium_tables, "ball_file_lines")
        if row["file_name"].endswith(".csv")
    ]
    headers = {name: text for name, line_no, text in lines if line_no == 1}
    parsed_rows = {
        (name, line_no): parse_reference_line(headers[name], text)
        for name, line_no, text in lines
        if line_no > 1 and text
    }
    complete_rows = {(*key, *values) for key, values in parsed_rows.items() if values}

    merged_rows = queries.ball_files_merge_split(spark, medium_tables).collect()
    assert sorted(row[:-1] for row in merged_rows) == sorted(complete_rows)
    assert Counter(row.split_name for row in merged_rows)["test"] == math.ceil(
        len(complete_rows) / 5
    )

    quality_by_file = {
        row.file_name: row
        for row in queries.ball_files_quality_gate(spark, medium_tables).collect()
    }
    assert set(quality_by_file) == {*headers, "(all)"}
    for name, quality_row in quality_by_file.items():
        is_incomplete = [
            values is None
            for (file_name, _), values in parsed_rows.items()
            if name in (file_name, "(all)")
        ]
        incomplete_ratio = sum(is_incomplete) / max(len(is_incomplete), 1)
        assert quality_row[1:] == (
            len(is_incomplete),
            sum(is_incomplete),
            incomplete_ratio,
            incomplete_ratio == 0,
            incomplete_ratio <= 0.4,
        )


def test_folder_merge_fails_before_writing_if_too_many_rows_are_incomplete(
    spark, tmp_path
):
    ball = PITCH | dict.fromkeys(schemas.BASES, True) | {"is_hr": 0, "stand": 'a, "b" '}
    balls_pdf = pd.DataFrame([ball | {"uid": n} for n in range(3)])[COLUMNS]
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    balls_pdf[COLUMNS[::-1]].to_csv(landing_dir / "a+b (copy).csv")
    balls_pdf.to_csv(landing_dir / "stray.CSV")
    balls_pdf[:3].drop(columns="hc_x").to_csv(landing_dir / "short.csv")

    with pytest.raises(DataError, match="3 of 6 rows"):
        files.merge_ball_files(spark, str(landing_dir), str(output_dir))
    balls_pdf[:2].drop(columns="hc_x").to_csv(landing_dir / "short.csv")
    with pytest.raises(DataError, match="short.csv line 2 lacks hc_x"):
        files.merge_ball_files(spark, str(landing_dir), str(output_dir), strict=True)
    assert not output_dir.exists()

    merged_df = files.merge_ball_files(spark, str(landing_dir), str(output_dir))
    assert sorted(row[:3] for row in merged_df.collect()) == [
        ("a+b (copy).csv", n + 2, n) for n in range(3)
    ]
    assert len(read_csv_folder(output_dir / "test")) == 1
    pd.testing.assert_frame_equal(
        read_csv_folder(output_dir).sort_values("uid", ignore_index=True),
        balls_pdf,
        check_dtype=False,
    )


def test_approximate_aggregates_stay_within_error_bounds(spark, medium_tables):
    pitches_pdf = pd.DataFrame(read_table(medium_tables, "pitch_feed"))
    pitches_by_season = dict(
        list(pitches_pdf.groupby(pd.to_datetime(pitches_pdf.game_date).dt.year))
    )

    distinct_counts = queries.pitch_distinct_approx(spark, medium_tables).collect()
    assert len(distinct_counts) == len(pitches_by_season) * len(pitches_pdf.columns)
    for season, name, n_non_null, estimate in distinct_counts:
        values = pitches_by_season[season][name]
        assert n_non_null == values.count() and estimate == pytest.approx(
            values.nunique(), rel=0.05
        )

    quartiles = queries.pitch_quartiles_approx(spark, medium_tables).collect()
    assert len(quartiles) == len(pitches_by_season) * len(schemas.PITCH_METRICS)
    for season, name, n_non_null, *estimates in quartiles:
        values = sorted(pitches_by_season[season][name].dropna())
        assert n_non_null == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            min_rank = math.floor((quantile - 0.001) * n_non_null)
            max_rank = math.ceil((quantile + 0.001) * n_non_null) + 1
            allowed_values = values[max(min_rank - 1, 0) : max_rank]
            assert estimate in (allowed_values or [None])

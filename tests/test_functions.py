from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from fungo.functions import dates
from fungo.functions.arrays import lookup_by_trial
from fungo.functions.cells import parse_cell
from fungo.functions.draws import uniform
from fungo.functions.numeric import safe_divide, round_half_even
from fungo.sources import schemas
from fungo.sources.tables import create_small_df


def evaluate_column(spark, column, data_type, values):
    return [
        row[0]
        for row in create_small_df(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_date_parsers_accept_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "00000000",
        "00000101",
        "20110231",
        "20230229",
        "2014-06-07",
        "2014067",
        " 20140607",
        "20140607\n",
        "",
        None,
    ]
    assert (
        evaluate_column(
            spark, dates.parse_compact_date("x"), "STRING", ["20240229", *invalid_dates]
        )
        == [date(2024, 2, 29)] + [None] * 10
    )
    date_strings = [
        "03-05-2016",
        "3-5-2016",
        "07-23-2009",
        "31-02-2011",
        "2016-05-03",
        "12/06/2021",
    ]
    assert (
        evaluate_column(spark, dates.parse_day_first_date("x"), "STRING", date_strings)
        == [date(2016, 5, 3)] + [None] * 5
    )


def test_week_starts_on_monday_across_year_boundary(spark):
    days = [date(2020, 12, 28), date(2021, 1, 3), date(2021, 1, 4)]
    assert evaluate_column(spark, dates.week_start("x"), "DATE", days) == [
        days[0],
        days[0],
        days[2],
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(*parts, tzinfo=timezone.utc)
        for parts in [(2024, 3, 1, 23, 59, 59, 999_999), (1969, 12, 31, 12)]
    ]
    assert evaluate_column(spark, dates.to_utc_date("x"), "TIMESTAMP", timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("decimals", "values", "expected"),
    [
        (
            0,
            [0.5, 1.5, 2.5, -2.5, 2.5 + 1e-10, 2.5 + 1e-8, None],
            [0, 2, 2, -2, 2, 3, None],
        ),
        (3, [0.0625, 0.2675, 0.2665, 0.26651], [0.062, 0.268, 0.266, 0.267]),
    ],
)
def test_rounds_midpoints_to_even(spark, decimals, values, expected):
    assert (
        evaluate_column(spark, round_half_even("x", decimals), "DOUBLE", values)
        == expected
    )


def test_safe_divide_returns_zero_for_null_or_non_positive_denominator(spark):
    assert evaluate_column(
        spark, safe_divide("3", "x"), "BIGINT", [4, 0, -1, None]
    ) == [0.75, 0, 0, 0]


def test_parse_cell_returns_null_for_invalid_values(spark):
    # Synthetic test data, including malformed values.
    cells = [
        "12",
        "-3.0",
        "1.5",
        "1e2",
        "9o.1",
        "1.5d",
        "NaN",
        "Infinity",
        "1e999",
        "n/a",
        "",
        "True",
    ]
    parsed = {
        data_type: evaluate_column(
            spark, F.expr(parse_cell("x", data_type)), "STRING", cells
        )
        for data_type in (schemas.WHOLE, schemas.REAL)
    }
    assert parsed[schemas.WHOLE] == [12, -3] + [None] * 10
    assert parsed[schemas.REAL] == [12, -3, 1.5, 100] + [None] * 8


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(20_000).select(
        uniform(1, "one", "id").alias("a"), uniform(1, "other", "id").alias("b")
    )
    min_value, mean, max_value, correlation = samples_df.agg(
        F.min("a"), F.avg("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert (
        0 <= min_value
        and max_value < 1
        and mean == pytest.approx(0.5, abs=0.01)
        and abs(correlation) < 0.03
    )


def test_fitted_parameters_are_constant_folded_without_precision_loss(spark):
    params_df = (
        spark.range(4)
        .selectExpr("int(id) AS trial")
        .select(lookup_by_trial({0: [1 / 3], 2: [1e-300]}).alias("values"))
    )
    assert [row[0] for row in params_df.collect()] == [[1 / 3], None, [1e-300], None]
    assert (
        "json" not in params_df._jdf.queryExecution().optimizedPlan().toString().lower()
    )

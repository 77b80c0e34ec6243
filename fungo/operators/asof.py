"""Point-in-time (as-of) aggregations: running totals, calendar-week totals and top-k rankings.

Events are pre-aggregated by entity and day before any window function runs. A window partition therefore holds
at most one row per calendar day, however skewed the events are across entities.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fungo.functions.dates import week_start
from fungo.functions.numeric import totals

# Days are counted from 0001-01-01 and grouped into nested spans of 1, 8, 64, ... days.
_DAYS_BEFORE_1970 = 719_162
_SPAN_BITS = 3
_N_LEVELS = 8
_MAX_DAY_NUMBER = 2**22


def totals_as_of(
    events_df: DataFrame,
    entity_cols: Sequence[str],
    date_col: str,
    counter_cols: Sequence[str],
    *,
    also_on: DataFrame | None = None,
    before_day: bool = False,
) -> DataFrame:
    """Return one row per entity and day with each counter's running total and weekly total (``week_<counter>``).

    ``also_on`` adds (entity, day) pairs that need a row even if they have no events, which turns an as-of
    join into an equi-join. Totals include the current day and the whole Monday-to-Sunday week; with
    ``before_day`` both end on the previous day. Events with a null date are dropped.
    """
    keys = [*entity_cols, date_col]
    events_df = events_df.select(*keys, *counter_cols)
    if also_on is not None:
        events_df = events_df.unionByName(
            also_on.select(*keys), allowMissingColumns=True
        )
    daily_df = (
        events_df.where(F.col(date_col).isNotNull())
        .groupBy(*keys)
        .agg(*totals(counter_cols))
    )

    running_frame = f"ORDER BY {date_col} ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if before_day else 'CURRENT ROW'}"
    running_window = f"PARTITION BY {', '.join(entity_cols)} {running_frame}"
    weekly_window = f"PARTITION BY {', '.join(entity_cols)}, week_start {running_frame if before_day else ''}"
    return daily_df.withColumn("week_start", week_start(date_col)).selectExpr(
        *keys,
        *(
            f"coalesce(sum({name}) OVER ({running_window}), 0) AS {name}"
            for name in counter_cols
        ),
        *(
            f"coalesce(sum({name}) OVER ({weekly_window}), 0) AS week_{name}"
            for name in counter_cols
        ),
    )


def top_k_as_of(
    states_df: DataFrame,
    requests_df: DataFrame,
    group_col: str,
    member_col: str,
    date_col: str,
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` members by latest state, with ``rank``, for each distinct (group, day) in ``requests_df``.

    ``states_df`` has at most one row per group, member and day. A state is valid until the member's next state.

    Joining each day to every member ever seen would scale with days times members. Instead, each state's validity
    interval is split into a few aligned spans of days, and only the top ``k`` states per span are kept. A day
    belongs to one span at each level, so its top ``k`` must be among the top ``k`` of those spans. Spark also
    applies both rank limits before the shuffle, so a group with very many members does not cause skew.
    """
    # Spark sorts fastest when the leading key has high cardinality, so the group column always comes last.
    span_keys = ["_span", group_col]
    span_top_k_df = _top_k_per_group(
        _split_validity_intervals(states_df, group_col, member_col, date_col),
        span_keys,
        order_by,
        k,
    ).drop("rank")
    span_exprs = (
        _span_key(f"shiftright({_day_number(date_col)}, {_SPAN_BITS * level})", level)
        for level in range(_N_LEVELS)
    )
    dates_df = requests_df.select(group_col, date_col).distinct()
    date_spans_df = dates_df.withColumn(
        "_span", F.expr(f"explode(array({', '.join(span_exprs)}))")
    )
    return _top_k_per_group(
        date_spans_df.join(span_top_k_df, span_keys).drop("_span"),
        [date_col, group_col],
        order_by,
        k,
    )


def _span_key(index_expr: str, level: str | int) -> str:
    return f"({index_expr}) * {_N_LEVELS} + {level}"


def _day_number(date_col: str) -> str:
    return f"unix_date({date_col}) + {_DAYS_BEFORE_1970}"


def _top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _split_validity_intervals(
    states_df: DataFrame, group_col: str, member_col: str, date_col: str
) -> DataFrame:
    """Split each state's validity interval into maximal aligned spans, returning one row per state and span."""
    fan_out = 1 << _SPAN_BITS
    next_start = F.lead("_start", default=_MAX_DAY_NUMBER).over(
        Window.partitionBy(member_col, group_col).orderBy(date_col)
    )
    return (
        states_df.withColumn("_start", F.expr(_day_number(date_col)))
        .withColumn("_stop", next_start)
        .withColumn(
            "_level",
            F.expr(
                f"explode(sequence(0, int(log2(_stop - _start + 0.5D) / {_SPAN_BITS})))"
            ),
        )
        .selectExpr(
            "*",
            f"shiftright(_start - 1, {_SPAN_BITS} * _level) + 1 AS _first",
            f"shiftright(_stop, {_SPAN_BITS} * _level) AS _end",
        )
        # Of the full spans in [_first, _end), skip _covered spans starting at _covered_from: higher levels cover them.
        .withColumn("_covered_from", F.expr(f"_first + pmod(-_first, {fan_out})"))
        .withColumn(
            "_covered", F.expr(f"greatest(_end - _end % {fan_out} - _covered_from, 0)")
        )
        .where("_first < _end - _covered")
        .withColumn("_span", F.expr("explode(sequence(_first, _end - _covered - 1))"))
        .withColumn(
            "_span",
            F.expr(
                _span_key(
                    "if(_span < _covered_from, _span, _span + _covered)", "_level"
                )
            ),
        )
        .drop(
            date_col,
            "_start",
            "_stop",
            "_level",
            "_first",
            "_end",
            "_covered_from",
            "_covered",
        )
    )

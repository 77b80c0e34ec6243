"""Filter the pitch feed to batted balls and conform them to the batted-ball schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.sources.schemas import (
    BALL_CATEGORIES,
    BASES,
    BATTED_BALLS,
    PITCH_FEED,
    PITCH_METRICS,
)
from fungo.sources.tables import conform_to_schema, read_input

FIRST_SEASON, LAST_SEASON = 2018, 2023

# Pitch results that count as in play. Bunts and foul tips are excluded regardless of the result.
IN_PLAY_DESCRIPTIONS = ["hit_into_play", "hit_into_play_no_out", "hit_into_play_score"]
EXCLUDED_EVENTS = [
    "bunt_foul_tip",
    "bunt_groundout",
    "bunt_lineout",
    "bunt_popout",
    "bunt_foul",
    "sac_bunt",
    "sac_bunt_double_play",
    "missed_bunt",
    "foul_bunt",
    "foul_tip",
]
HOME_RUN_EVENT = "home_run"


def read_pitch_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the pitch feed with its declared schema, filling missing tracking columns with nulls."""
    optional_cols = set(PITCH_FEED.fieldNames()) - {"game_date", "description"}
    return conform_to_schema(
        read_input(spark, path, PITCH_FEED, optional_cols), PITCH_FEED
    )


def is_in_play() -> Column:
    is_excluded = F.col("events").isNotNull() & F.col("events").isin(EXCLUDED_EVENTS)
    return F.col("description").isin(IN_PLAY_DESCRIPTIONS) & ~is_excluded


def is_batted_ball() -> Column:
    """Return a predicate for balls in play with non-null hit coordinates."""
    return is_in_play() & F.col("hc_x").isNotNull() & F.col("hc_y").isNotNull()


def is_complete() -> Column:
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in [*BALL_CATEGORIES, *PITCH_METRICS]
        )
    )


def is_home_run() -> Column:
    return F.col("events").eqNullSafe(HOME_RUN_EVENT)


def select_batted_balls(pitches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select batted balls from a batch or stream: the 34 schema columns (``uid`` is the game ID) plus ``season``."""
    derived_cols = {
        "uid": F.col("game_pk"),
        "is_hr": is_home_run().cast("bigint"),
        "season": F.year("game_date"),
        **{base: F.col(base).isNotNull() for base in BASES},
    }
    return (
        pitches.where(is_batted_ball())
        .withColumns(derived_cols)
        .selectExpr(*BATTED_BALLS.fieldNames(), "season", *keep)
    )

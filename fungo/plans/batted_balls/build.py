"""Build the cleaned, renumbered batted-ball table for a range of seasons."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fungo.operators.ordering import number_rows
from fungo.plans.batted_balls import feed
from fungo.session import run_concurrently
from fungo.sources.tables import write_csv
from fungo.sources.workspace import materialize

log = logging.getLogger(__name__)

_PLAY_ORDER = ["season", "uid", "at_bat_number", "pitch_number"]


def clean_batted_balls(
    pitches: DataFrame,
    first_year: int = feed.FIRST_SEASON,
    last_year: int = feed.LAST_SEASON,
) -> DataFrame:
    """Return complete batted-ball records for the given seasons, with a 0-based ``uid`` in play order."""
    in_date_range = F.col("game_date").between(
        date(first_year, 1, 1), date(last_year, 12, 31)
    )
    # Exact duplicates are interchangeable; the ID is only a salt that spreads heavily duplicated rows across tasks.
    balls = materialize(
        feed.select_batted_balls(pitches.where(in_date_range)).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    _log_season_counts(balls, range(first_year, last_year + 1))
    order_by = [
        *_PLAY_ORDER,
        *(name for name in balls.columns if name not in _PLAY_ORDER),
    ]
    return number_rows(balls.where(feed.is_complete()), order_by, "uid")[0].drop("copy")


def build_batted_balls(
    spark: SparkSession,
    feed_path: str,
    output_folder: str,
    first_year: int = feed.FIRST_SEASON,
    last_year: int = feed.LAST_SEASON,
) -> DataFrame:
    """Write the cleaned batted balls both partitioned by season and as one combined table."""
    balls = clean_batted_balls(
        feed.read_pitch_feed(spark, feed_path), first_year, last_year
    )
    writes = [
        lambda: write_csv(balls, f"{output_folder}/seasons", partition_by="season"),
        lambda: write_csv(balls.drop("season"), f"{output_folder}/combined"),
    ]
    run_concurrently(spark, lambda write: write(), writes)
    return balls


def _log_season_counts(balls: DataFrame, seasons: range) -> None:
    counts_df = balls.groupBy("season").agg(
        F.count("*"), F.count_if(feed.is_complete())
    )
    counts_by_season = {season: counts for season, *counts in counts_df.collect()}
    for season in seasons:
        if season in counts_by_season:
            log.info(
                "Season %d: %d batted balls, %d after dropping incomplete ones.",
                season,
                *counts_by_season[season],
            )
        else:
            log.warning("Season %d has no batted balls.", season)

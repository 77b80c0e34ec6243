"""Resumable loading of the pitch feed into monthly batted-ball partitions, with retries."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fungo.plans.batted_balls import feed
from fungo.sources import filesystem
from fungo.sources.keyed_table import KeyedTable
from fungo.sources.tables import create_small_df, write_csv, write_empty_partition

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
_LOAD_LOG_SCHEMA = "month_start DATE, n_pitches BIGINT, n_in_play BIGINT, n_loaded BIGINT, n_complete BIGINT, n_home_runs BIGINT"


@dataclass(frozen=True)
class MonthlyLoader:
    """Writes monthly partitions under ``folder/balls`` and records each month in a load log once it is written.

    ``fetch(months)`` returns a feed covering at least those months, each identified by its first day.
    """

    spark: SparkSession
    fetch: Callable[[Sequence[date]], DataFrame]
    folder: str
    retry_pause_seconds: float = 5.0

    @property
    def ledger(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/ledger",
            ["month_start"],
            StructType.fromDDL(_LOAD_LOG_SCHEMA),
        )

    def run(self, months: Sequence[date], reload: Collection[date] = ()) -> DataFrame:
        """Load pending months and those in ``reload``; return each month's counts, null if it never loaded.

        All pending months are loaded in one pass over the feed. Only if that fails are they retried individually,
        so one failing month cannot block the others.
        """
        completed = {
            row.month_start
            for row in self.ledger.read().select("month_start").collect()
        }
        pending = [
            month for month in months if month not in completed or month in reload
        ]
        if len(pending) == 1 or (pending and not self._attempt(pending)):
            for month in pending:
                if not any(
                    self._attempt([month], is_retry=attempt > 0)
                    for attempt in range(MAX_ATTEMPTS)
                ):
                    log.error(
                        "Giving up on %s after %d attempts.",
                        f"{month:%Y-%m}",
                        MAX_ATTEMPTS,
                    )
        months_df = create_small_df(
            self.spark, [(month,) for month in months], "month_start DATE"
        )
        counts_df = months_df.join(self.ledger.read(), "month_start", "left")
        return counts_df.withColumn(
            "kept_share", F.try_divide("n_complete", "n_loaded")
        )

    def _attempt(self, months: Sequence[date], is_retry: bool = False) -> bool:
        if is_retry:
            time.sleep(self.retry_pause_seconds)
        try:
            self._load(months)
        except Exception as exc:
            log.warning(
                "Loading %s to %s failed: %s",
                f"{months[0]:%Y-%m}",
                f"{months[-1]:%Y-%m}",
                exc,
            )
            return False
        return True

    def _load(self, months: Sequence[date]) -> None:
        game_date = F.col("game_date")
        # The date range predicate is pushed down to the scan and prunes files that the month filter cannot.
        in_range_df = self.fetch(months).where(
            game_date.between(min(months), F.last_day(F.lit(max(months))))
        )
        months_by_key = {f"{month:%Y-%m}": month for month in months}
        pitches = in_range_df.withColumn(
            "month", game_date.cast("string").substr(1, 7)
        ).where(F.col("month").isin(list(months_by_key)))

        is_loaded = feed.is_batted_ball()
        filters = [
            F.lit(True),
            feed.is_in_play(),
            is_loaded,
            is_loaded & feed.is_complete(),
            is_loaded & feed.is_home_run(),
        ]
        observed_counts = {
            key: counts
            for key, *counts in pitches.groupBy("month")
            .agg(*map(F.count_if, filters))
            .collect()
        }
        counts_by_month = {
            key: observed_counts.get(key, [0] * len(filters)) for key in months_by_key
        }

        balls = feed.select_batted_balls(pitches, keep=["month"]).drop("season")
        existing_partitions = filesystem.list_names(self.spark, f"{self.folder}/balls")
        write_csv(
            balls.hint("rebalance", "month"),
            f"{self.folder}/balls",
            "month",
            keep_other_partitions=True,
        )
        for key, (_, _, n_loaded, _, _) in counts_by_month.items():
            if n_loaded == 0 and f"month={key}" in existing_partitions:
                write_empty_partition(
                    balls.drop("month"), f"{self.folder}/balls", f"month={key}"
                )
        log_entries = create_small_df(
            self.spark,
            [(months_by_key[key], *counts) for key, counts in counts_by_month.items()],
            _LOAD_LOG_SCHEMA,
        )
        self.ledger.upsert(log_entries, self.ledger.version + 1)


def load_months(
    spark: SparkSession,
    feed_path: str,
    output_folder: str,
    first_year: int = feed.FIRST_SEASON,
    last_year: int = feed.LAST_SEASON,
    reload: Collection[date] = (),
) -> DataFrame:
    """Load all pending months in the given years from the feed, and return the row counts for each filter."""
    pitches = feed.read_pitch_feed(spark, feed_path)
    months = [
        date(year, month, 1)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]
    return MonthlyLoader(spark, lambda _: pitches, output_folder).run(months, reload)

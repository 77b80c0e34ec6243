"""Incremental refresh of a stored feature table from new and late-arriving box scores."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fungo.functions.dates import week_start
from fungo.operators.lookup import join_lookup
from fungo.plans.box_scores import clubs, jobs
from fungo.plans.box_scores.batters import compute_lineup_strength
from fungo.plans.box_scores.clubs import TEAM_DAY_KEY, OPPONENT_DAY_KEY
from fungo.plans.box_scores.features import (
    FEATURE_KEY,
    assemble_features,
    revalued_days,
)
from fungo.plans.box_scores.summaries import (
    BATTER_DAY,
    SIDE_KEY,
    Summaries,
    merge_summaries,
    summarise,
)
from fungo.session import run_concurrently, small_shuffle_tasks
from fungo.sources import filesystem, schemas
from fungo.sources.keyed_table import KeyedTable
from fungo.sources.workspace import materialize, scratch_scope, get_scan_size_bytes

log = logging.getLogger(__name__)

FEATURE_TABLE_SCHEMA = StructType(
    [
        StructField("gid", schemas.TEXT),
        *schemas.drop_fields(schemas.WIN_STATS, "row_id"),
    ]
)
_ROLL_UP_KEYS = {
    "batting_sides": SIDE_KEY,
    "pitching_sides": SIDE_KEY,
    "batter_days": BATTER_DAY,
}
# Ranking batters shuffles several copies of each batter-day row, totalling about this multiple of the stored size.
_RANKING_GROWTH = 16


@dataclass(frozen=True)
class Reach:
    """The scope of team history to recompute for a set of updates, given ``totals`` that already include them.

    ``batting`` and ``pitching`` list each affected team (``club``) and the Monday of its first affected week
    (``since``). If they are None, the scope is the full history.
    """

    totals: Summaries
    batting: DataFrame | None = None
    pitching: DataFrame | None = None

    @classmethod
    def of(cls, updates: Summaries, totals: Summaries) -> "Reach":
        def get_start_dates(*team_days: DataFrame) -> DataFrame:
            earliest_dates = (
                reduce(DataFrame.union, team_days)
                .toDF("club", "day")
                .groupBy("club")
                .agg(F.min("day").alias("day"))
            )
            return materialize(
                earliest_dates.select("club", week_start("day").alias("since"))
            )

        # A late-arriving line may be missing its date or opponent, so look up both in the totals.
        updated_batting = _null_safe_semi_join(
            totals.batting_sides, updates.batting_sides, SIDE_KEY
        )
        updated_pitching = _null_safe_semi_join(
            totals.pitching_sides, updates.pitching_sides, SIDE_KEY
        )
        return cls(
            totals,
            get_start_dates(
                updated_batting.select(*TEAM_DAY_KEY),
                updates.batter_days.select(*TEAM_DAY_KEY),
            ),
            get_start_dates(
                updated_pitching.select(*TEAM_DAY_KEY),
                updated_batting.select(*OPPONENT_DAY_KEY),
            ),
        )

    def batting_history(self) -> DataFrame:
        history = clubs.batting_history(
            _filter_affected_teams(self.totals.batting_sides, self.batting)
        )
        return _filter_affected_days(history, self.batting)

    def pitching_history(self) -> DataFrame:
        affected_games = _filter_affected_days(
            clubs.outcomes(self.totals.batting_sides), self.pitching, "opp"
        )
        history = clubs.pitching_history(
            affected_games,
            _filter_affected_teams(self.totals.pitching_sides, self.pitching),
        )
        return _filter_affected_days(history, self.pitching, "opp")

    def lineups(self) -> DataFrame:
        """Recompute lineup strength, rolling earlier rows into the first affected date to preserve cumulative totals."""
        batter_days = self.totals.batter_days
        if self.batting is not None:
            clamped_days = _filter_affected_teams(batter_days, self.batting).withColumn(
                "game_date", F.greatest("game_date", "since")
            )
            batter_days = merge_summaries(
                self.totals._replace(batter_days=clamped_days)
            ).batter_days
        return compute_lineup_strength(
            batter_days,
            _filter_affected_days(
                clubs.outcomes(self.totals.batting_sides), self.batting
            ),
        )

    def sides(self) -> DataFrame:
        """Return the sides whose batting or opponent pitching metrics may have changed."""
        sides = self.totals.batting_sides
        return _filter_affected_days(sides, self.batting).unionByName(
            _filter_affected_days(sides, self.pitching, "opp")
        )


_HISTORIES = {
    "batting": (TEAM_DAY_KEY, Reach.batting_history),
    "lineups": (TEAM_DAY_KEY, Reach.lineups),
    "pitching": (OPPONENT_DAY_KEY, Reach.pitching_history),
}


@dataclass(frozen=True)
class FeatureStore:
    """Incrementally maintained team-game features, stored in ``folder``. Supports one writer at a time.

    A load's raw lines are read only to write their aggregates, which are then merged into the stored totals. Window
    functions run only for affected teams, and features are rebuilt only for games within the load's ``Reach`` or
    whose rounded metrics change with the new league average. Other history may be scanned but is not rebuilt.
    Each table's version is the number of loads applied to it, so tables recover independently after an interruption.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/features", FEATURE_KEY, FEATURE_TABLE_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(
        self, load_id: str, batting_lines: DataFrame, pitching_lines: DataFrame
    ) -> None:
        """Ingest and publish a load. Idempotent: a retry completes an interrupted call and is otherwise a no-op."""
        self.receive(load_id, batting_lines, pitching_lines)
        self.publish()

    def receive(
        self, load_id: str, batting_lines: DataFrame, pitching_lines: DataFrame
    ) -> None:
        """Write a load's aggregates. The receipt is written last and acts as the commit marker."""
        receipts = self._receipts()
        if any(receipt["load_id"] == load_id for receipt in receipts):
            log.info("Load %s was received before.", load_id)
            return
        attempt_dir = f"loads/{uuid.uuid4().hex}"
        summaries = summarise(batting_lines, pitching_lines)._asdict()
        run_concurrently(
            self.spark,
            lambda name: summaries[name].write.parquet(
                f"{self.folder}/{attempt_dir}/{name}"
            ),
            summaries,
        )
        receipt_path = f"{self.folder}/receipts/{len(receipts) + 1:09d}.json"
        filesystem.write_json(
            self.spark, receipt_path, {"load_id": load_id, "folder": attempt_dir}
        )

    def publish(self) -> None:
        """Apply all pending loads to the feature table."""
        receipts = self._receipts()
        n_published = max(self.table.version, 0)
        if n_published == len(receipts):
            return
        shuffle_bytes = _RANKING_GROWTH * get_scan_size_bytes(
            self._roll_up("batter_days", receipts)
        )
        with scratch_scope(self.spark), small_shuffle_tasks(self.spark, shuffle_bytes):
            summaries = run_concurrently(
                self.spark, lambda name: self._summed(name, receipts), _ROLL_UP_KEYS
            )
            totals = Summaries(**summaries)

            @cache
            def get_scope(n_applied: int) -> Reach:
                return (
                    Reach.of(self._stacked(receipts[n_applied:]), totals)
                    if n_applied
                    else Reach(totals)
                )

            pending_scope = get_scope(n_published)
            histories = run_concurrently(
                self.spark,
                lambda name: self._history(name, get_scope, len(receipts)),
                _HISTORIES,
            )
            sides = totals.batting_sides
            league_avg = clubs.compute_league_batting_average(sides).first()[0]
            batting_form = clubs.select_batting_metrics(
                histories["batting"], F.lit(league_avg)
            )
            feature_inputs = batting_form, histories["lineups"], histories["pitching"]
            if n_published:
                new_sides = self._stacked(receipts[n_published:]).batting_sides
                stale_games = _find_stale_games(
                    pending_scope, new_sides, histories["batting"], league_avg
                )
                current = assemble_features(
                    sides.join(stale_games, "gid", "semi"), *feature_inputs
                )
                changes = _compute_changes(
                    self.read().join(stale_games, "gid", "semi"), current
                )
            else:
                changes = assemble_features(sides, *feature_inputs)
            self.table.upsert(changes, len(receipts))

    def _summed(self, name: str, receipts: list[dict]) -> DataFrame:
        """Update and return one summary's totals across all loads, re-aggregating only the keys in pending loads."""
        schema = self._roll_up(name, receipts[-1:]).schema
        table = KeyedTable(
            self.spark, f"{self.folder}/totals/{name}", _ROLL_UP_KEYS[name], schema
        )
        if pending := receipts[max(table.version, 0) :]:
            updates = self._stacked(pending)
            new_rows = getattr(updates, name)
            combined = updates._replace(
                **{
                    name: new_rows.unionByName(
                        _null_safe_semi_join(table.read(), new_rows, table.keys)
                    )
                }
            )
            table.upsert(getattr(merge_summaries(combined), name), len(receipts))
        return table.read()

    def _history(
        self, name: str, get_scope: Callable[[int], Reach], n_loads: int
    ) -> DataFrame:
        keys, compute_history = _HISTORIES[name]
        table = KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            keys,
            compute_history(get_scope(0)).schema,
        )
        if (n_applied := max(table.version, 0)) < n_loads:
            table.upsert(compute_history(get_scope(n_applied)), n_loads)
        return table.read()

    def _receipts(self) -> list[dict]:
        folder = f"{self.folder}/receipts"
        names = filesystem.list_names(self.spark, folder)
        return [
            filesystem.read_json(self.spark, f"{folder}/{name}")
            for name in names
            if name.endswith(".json")
        ]

    def _stacked(self, receipts: list[dict]) -> Summaries:
        return Summaries(*(self._roll_up(name, receipts) for name in Summaries._fields))

    def _roll_up(self, name: str, receipts: list[dict]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{receipt['folder']}/{name}" for receipt in receipts)
        )


def refresh_features(
    spark: SparkSession,
    batting_path: str,
    pitching_path: str,
    store_folder: str,
    load_id: str,
) -> DataFrame:
    """Apply one load of box-score files to a stored feature table."""
    store = FeatureStore(spark, store_folder)
    store.apply(
        load_id,
        jobs.read_batting(spark, batting_path),
        jobs.read_pitching(spark, pitching_path),
    )
    return store.read()


def _null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
    return left.join(
        right_keys, [F.expr(f"{key} <=> _wanted_{key}") for key in keys], "semi"
    )


def _filter_affected_teams(
    df: DataFrame, start_dates: DataFrame | None, team_col: str = "team"
) -> DataFrame:
    """Filter to affected teams and add each team's ``since`` date."""
    if start_dates is None:
        return df
    return join_lookup(
        df, start_dates.withColumnRenamed("club", team_col), [team_col]
    ).where("since IS NOT NULL")


def _filter_affected_days(
    df: DataFrame, start_dates: DataFrame | None, team_col: str = "team"
) -> DataFrame:
    """Filter to affected teams' rows on or after their first affected date."""
    return (
        df
        if start_dates is None
        else _filter_affected_teams(df, start_dates, team_col)
        .where("game_date >= since")
        .drop("since")
    )


def _find_stale_games(
    scope: Reach, new_sides: DataFrame, batting_history: DataFrame, league_avg: float
) -> DataFrame:
    """Return the ``gid`` of each game whose stored feature rows may be stale."""
    sides = scope.totals.batting_sides
    previous_counts = sides.select("b_h", "b_ab").union(
        new_sides.selectExpr("-b_h", "-b_ab")
    )
    changed_days = revalued_days(
        batting_history,
        clubs.compute_league_batting_average(previous_counts).first()[0],
        league_avg,
    )
    stale_sides = (
        new_sides,
        scope.sides(),
        sides.join(materialize(changed_days), TEAM_DAY_KEY, "semi"),
    )
    return materialize(
        reduce(DataFrame.union, (df.select("gid") for df in stale_sides)).distinct()
    )


def _compute_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return inserts and updates from ``current``, plus tombstones for keys found only in ``stored``."""
    values = F.struct(*(name for name in current.columns if name not in FEATURE_KEY))
    joined = stored.select(*FEATURE_KEY, values.alias("old")).join(
        current.select(*FEATURE_KEY, values.alias("new")), FEATURE_KEY, "full"
    )
    return joined.where("NOT old <=> new").selectExpr(
        *FEATURE_KEY, "new.*", "new IS NULL AS _deleted"
    )

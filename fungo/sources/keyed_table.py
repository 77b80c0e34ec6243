"""Upserts into plain Parquet."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fungo.sources import filesystem
from fungo.sources.tables import create_small_df
from fungo.sources.workspace import get_scan_size_bytes

_VERSION_FOLDER = re.compile(
    r"(?P<version>\d{12})-(?P<kind>changes|merged|snapshot)-[0-9a-f]{32}"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Each upsert writes only its changed rows to a new directory, and reads return the latest row for each key.
    Directories are visible only after Spark commits them, so an interrupted write has no effect. Replaying an
    existing version is a no-op. Every ``compact_every`` upserts, the changes are compacted into one directory.
    The full snapshot is rewritten only when the changes reach half its size, which keeps write cost proportional
    to the size of the changes. Directories superseded by a compaction are never read again.
    """

    spark: SparkSession
    folder: str
    keys: list[str]
    schema: StructType
    compact_every: int = 32

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has never been written."""
        active_dirs = self._live_folders()
        return int(active_dirs[0]["version"]) if active_dirs else -1

    def read(self) -> DataFrame:
        active_dirs = self._live_folders()
        if not active_dirs:
            return create_small_df(self.spark, [], self.schema.toDDL())
        *change_dirs, snapshot_dir = active_dirs
        df = self._history([snapshot_dir])
        return (
            self._patched(df, self._history(change_dirs)) if change_dirs else df
        ).drop("_version", "_deleted")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` as ``version``. A true value in the optional ``_deleted`` column deletes that key."""
        active_dirs = self._live_folders()
        if active_dirs and version <= int(active_dirs[0]["version"]):
            return
        deleted_expr = "_deleted" if "_deleted" in df.columns else "false AS _deleted"
        df = df.selectExpr(
            *self.schema.fieldNames(), f"{version}L AS _version", deleted_expr
        )
        if not active_dirs:
            kind, df = "snapshot", df.where("NOT _deleted")
        elif len(active_dirs) >= max(self.compact_every, 2):
            changes = self._history(active_dirs[:-1])
            snapshot = self._history(active_dirs[-1:])
            if 2 * get_scan_size_bytes(changes) >= get_scan_size_bytes(snapshot):
                kind = "snapshot"
                df = self._patched(snapshot, df.unionByName(changes))
            else:
                kind = "merged"
                df = self._newest(df.unionByName(changes))
        else:
            kind = "changes"
        df.write.parquet(f"{self.folder}/{version:012d}-{kind}-{uuid.uuid4().hex}")

    def _live_folders(self) -> list[re.Match]:
        """Return committed directories not superseded by compaction, from the newest back to the latest snapshot."""
        active_dirs = []
        for name in reversed(filesystem.list_names(self.spark, self.folder)):
            match = _VERSION_FOLDER.fullmatch(name)
            if (
                not match
                or active_dirs
                and active_dirs[-1]["kind"] == "merged"
                and match["kind"] != "snapshot"
            ):
                continue
            if filesystem.is_committed(self.spark, f"{self.folder}/{name}"):
                active_dirs.append(match)
                if match["kind"] == "snapshot":
                    break
        return active_dirs

    def _history(self, version_dirs: list[re.Match]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, _version BIGINT, _deleted BOOLEAN"
        )
        return reader.parquet(
            *(f"{self.folder}/{match.string}" for match in version_dirs)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return changes.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _patched(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``snapshot``.

        Only the changes are sorted. When they are small enough, Spark broadcasts them to avoid shuffling the snapshot.
        """
        changed_keys = changes.selectExpr(
            *(f"{key} AS _changed_{key}" for key in self.keys)
        )
        unchanged_df = snapshot.join(
            changed_keys,
            [F.expr(f"{key} <=> _changed_{key}") for key in self.keys],
            "anti",
        )
        return unchanged_df.unionByName(self._newest(changes).where("NOT _deleted"))

"""Exactly-once streaming sinks. Each sink stores its table and checkpoint under one folder."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fungo.sources.keyed_table import KeyedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamingSink(ABC):
    rows: DataFrame
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval`` (e.g. "1 minute"), or stop once caught up if unset."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


@dataclass(frozen=True)
class AppendSink(StreamingSink):
    """Append-only Parquet sink. The file sink's metadata log hides files from uncommitted and replayed batches."""

    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.folder}/table"
        )

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return writer.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class UpsertSink(StreamingSink):
    """Sink for a streaming aggregation by ``keys``. Each micro-batch upserts only the rows that changed.

    There is no watermark, because a row may arrive years late and must still be counted. The state therefore holds
    one row per key, and is kept in RocksDB rather than on the heap unless the session configures another state store.
    """

    keys: list[str]

    def start(self, interval: str | None = None) -> StreamingQuery:
        conf = self.rows.sparkSession.conf
        if conf.get(_STATE_STORE_SETTING, None):
            return super().start(interval)
        # A query copies the session config at startup, so the setting can be unset afterwards.
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
        try:
            return super().start(interval)
        finally:
            conf.unset(_STATE_STORE_SETTING)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.rows.sparkSession, f"{self.folder}/table", self.keys, self.rows.schema
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if batch_id > table.version:
            table.upsert(batch_df, batch_id)
        else:
            # This replayed batch is already in the table, but it must be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

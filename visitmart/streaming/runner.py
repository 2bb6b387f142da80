"""Shared streaming components: the file source and an exactly-once micro-batch sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitmart.sources.folder import SCHEMAS
from visitmart.storage.tables import StoredTable, TableStore

# Caps the micro-batch size, which also limits how much data a single key can send to one task.
BATCH_LIMIT = {"maxBytesPerTrigger": str(16 << 30)}


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    rate_limit: Mapping[str, str] = BATCH_LIMIT,
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the input table's declared schema."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that update tables under a root path.

    Restarting a job with the same root resumes it from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame of changes to apply."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> Iterable[StoredTable]:
        """Write a micro-batch's changes and return the tables to publish."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed micro-batch."""

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start the job with a trigger interval such as '1 minute', or with ``availableNow`` if none is given."""
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        return [self._launch(writer, "changes", trigger_interval)]

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, interval: str | None
    ) -> StreamingQuery:
        configured = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return configured.option(
            "checkpointLocation",
            (self.store.root / "_checkpoints" / checkpoint_name).uri,
        ).start()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch and publish its ID with the tables, so a replay after a restart is skipped."""
        if batch_id > self.store.current().notes.get("batch_id", -1):
            self.store.publish(self.apply(batch_df), batch_id=batch_id)
        else:
            # Spark only commits a micro-batch's state if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

"""Maintain each patient's current profile from out-of-order CRM messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitmart.operators.frames import deduplicate_by_key
from visitmart.storage.tables import StoredTable
from visitmart.streaming.runner import StreamJob
from visitmart.warehouse.dimensions import PROFILE_ATTRIBUTES

_VALID_MESSAGE_CONDITION = "patient_id IS NOT NULL AND change_date IS NOT NULL"


class CurrentProfile(StreamJob):
    """Keeps the latest message per patient by ``change_date``, breaking ties by the highest ``change_id``."""

    output_mode = "update"
    _TABLE = "current_profile"

    def __init__(self, spark: SparkSession, root: str, messages: DataFrame):
        super().__init__(spark, root)
        self._messages = messages
        self._rejects = (self.store.root / "rejected_messages").uri

    def changes(self) -> DataFrame:
        profiles_df = self._messages.filter(_VALID_MESSAGE_CONDITION).select(
            "patient_id", *PROFILE_ATTRIBUTES, "change_date", "change_id"
        )
        return deduplicate_by_key(
            profiles_df, ["patient_id"], ["change_date", "change_id"]
        )

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        return [
            self.store.on_top(self.store.write(self._TABLE, batch_df, key="patient_id"))
        ]

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        rejects_writer = (
            self._messages.filter(f"NOT ({_VALID_MESSAGE_CONDITION})")
            .writeStream.format("parquet")
            .option("path", self._rejects)
        )
        return [
            *super().start(trigger_interval),
            self._launch(rejects_writer, "rejects", trigger_interval),
        ]

    def read(self) -> DataFrame:
        return self.store.read(self._TABLE)

    def rejected(self) -> DataFrame:
        """Return the messages rejected for a null ``patient_id`` or ``change_date``."""
        return self.spark.read.schema(self._messages.schema).parquet(self._rejects)

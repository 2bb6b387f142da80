"""Incrementally update the encounter fact table and the utilization mart.

Both jobs apply the batch models to incoming rows. Dimensions are static while a job runs and should
ideally come from a persisted warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.frames import summarize, sums, union_all
from visitmart.operators.skew import lookup_join
from visitmart.storage.keyed import KeyedTable
from visitmart.storage.tables import StoredTable
from visitmart.streaming.runner import StreamJob
from visitmart.warehouse.marts import utilization_from_totals, utilization_totals
from visitmart.warehouse.star import Star


class EncounterFact(StreamJob):
    """Maintains the encounter fact table from separate streams of landed encounters and claims.

    Input history is stored in a table rather than the state store, because the number of rows per id
    is unbounded. Each micro-batch reads only the files that may contain its encounter ids, then
    recomputes and upserts only those encounters. Null ids never match.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        encounters: DataFrame,
        claims: DataFrame,
        dimensions: Star,
    ):
        super().__init__(spark, root)
        self._dimensions = dimensions
        self._streams = {"encounters": encounters, "claims": claims}

    def changes(self) -> DataFrame:
        return union_all(
            stream_df.selectExpr(
                f"'{name}' AS stream", "encounter_id", f"struct(*) AS {name}"
            )
            for name, stream_df in self._streams.items()
        )

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        history_table = KeyedTable(self.store, "arrived", "encounter_id")
        staged_table = self.store.write("arrived", batch_df)
        input_df = batch_df = self.store.scan(staged_table)
        candidates = history_table.files_named_by(batch_df)
        if candidates.layers:
            ids_df = batch_df.select("encounter_id").distinct()
            input_df = union_all(
                [
                    batch_df,
                    lookup_join(
                        self.store.scan(candidates), ids_df, "encounter_id", "semi"
                    ),
                ]
            )
        landed_dfs = {
            name: input_df.filter(f"stream = '{name}'").select(f"{name}.*")
            for name in self._streams
        }
        updates_df = self._dimensions.with_landed(**landed_dfs).fact_to_store(
            "fct_encounters"
        )
        fact_table = self.store.write("fct_encounters", updates_df, key="encounter_id")
        return [
            history_table.adopt(staged_table, candidates),
            self.store.on_top(fact_table),
        ]

    def read(self) -> DataFrame:
        return self.store.read("fct_encounters")


class ClinicUtilization(StreamJob):
    """Maintains the monthly utilization mart by adding each micro-batch of landed encounters to running totals."""

    _MART = "mart_clinic_utilization_monthly"

    def __init__(
        self, spark: SparkSession, root: str, encounters: DataFrame, dimensions: Star
    ):
        super().__init__(spark, root)
        self._dimensions = dimensions
        self._encounters = encounters

    def changes(self) -> DataFrame:
        return self._encounters

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        totals_df = utilization_totals(
            self._dimensions.with_landed(encounters=batch_df)["visits"]
        )
        if previous_totals := self.store.current().tables.get("totals"):
            group_columns = totals_df.columns[:2]
            metric_columns = totals_df.columns[2:]
            totals_df = summarize(
                union_all([totals_df, self.store.scan(previous_totals)]),
                group_columns,
                *sums(metric_columns),
            )
        totals_table = self.store.write("totals", totals_df)
        mart_df = utilization_from_totals(
            self.store.scan(totals_table), self._dimensions["dim_clinic_location"]
        )
        return [totals_table, self.store.write(self._MART, mart_df)]

    def read(self) -> DataFrame:
        return self.store.read(self._MART)

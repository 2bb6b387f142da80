"""Landing tables holding one raw snapshot as untyped Parquet, plus an audit table of manifests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES
from visitmart.functions.dates import day_literal
from visitmart.functions.text import quoted
from visitmart.operators.frames import Tables, create_small_df, summarize, union_all
from visitmart.session import run_concurrently
from visitmart.sources.lake import RawLake
from visitmart.storage.tables import StoredTable, TableStore
from visitmart.warehouse.staging import MISTYPED, has_cast_failure, apply_landed_schema

AUDIT_TABLE = "ingestion_manifest"

_PROFILE_SCHEMA = (
    "table_name string, ingest_date date, row_count bigint, null_cells bigint"
)


class MalformedSnapshot(ValueError):
    """Raised when a snapshot contains a line that is not a JSON object."""


class LandingZone:
    """The landing tables under one root. Each load replaces all of them atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._store = TableStore(spark, root)

    def load(self, lake: RawLake, day: date) -> dict[str, int]:
        """Replace the tables with one date's snapshot and return their row counts."""
        stored_tables = self.write(lake, day)
        self.publish(stored_tables, day)
        return {table.name: table.rows_written for table in stored_tables}

    def write(self, lake: RawLake, day: date) -> list[StoredTable]:
        """Write the tables without publishing them (the first phase of a load).

        Rows with cast failures are counted as ``flagged``, so a strict build needs no separate validation scan.
        Values that don't match even the landed type, such as 'N/A' for an amount, go to the ``MISTYPED`` column.
        """
        if not lake.has_snapshot(day):
            raise FileNotFoundError(f"{day} has not been ingested into {lake.root}")
        entities_by_table = {entity.landing_table: entity for entity in ENTITIES}

        def write_table(name: str) -> StoredTable:
            if name == AUDIT_TABLE:
                return self._store.write(name, lake.manifest_history())
            entity = entities_by_table[name]
            df = apply_landed_schema(
                entity, lake.read(entity.source, entity.name, day, as_text=True)
            )
            return self._store.write(
                name, df, flag=f"{has_cast_failure(entity)} OR {MISTYPED} IS NOT NULL"
            )

        try:
            return run_concurrently(
                self.spark, write_table, [*entities_by_table, AUDIT_TABLE]
            )
        except (Py4JJavaError, PySparkException) as error:
            if "MALFORMED_RECORD_IN_PARSING" not in str(error):
                raise
            raise MalformedSnapshot(
                f"the snapshot of {day} in {lake.root} has a malformed record"
            ) from error

    def publish(self, stored_tables: Iterable[StoredTable], day: date) -> None:
        """Make the written tables visible to readers (the second phase of a load)."""
        self._store.publish(stored_tables, ingest_date=day.isoformat())

    def load_manifests(self, lake: RawLake) -> DataFrame:
        """Replace only the audit table, and return it."""
        audit_table = self._store.write(AUDIT_TABLE, lake.manifest_history())
        self._store.publish([audit_table], **self._store.current().notes)
        return self._store.scan(audit_table)

    def tables(
        self,
        stored_tables: Iterable[StoredTable] | None = None,
        with_mistyped: bool = False,
    ) -> Tables:
        """Return the given tables (by default the published ones), keyed by entity name.

        The ``MISTYPED`` column is dropped unless ``with_mistyped`` is set.
        """
        stored_tables = (
            self._store.current().tables.values()
            if stored_tables is None
            else stored_tables
        )
        entity_names = {entity.landing_table: entity.name for entity in ENTITIES}
        tables = {
            entity_names.get(table.name, table.name): self._store.scan(table)
            for table in stored_tables
        }
        if not tables:
            raise FileNotFoundError(f"nothing has been landed in {self._store.root}")
        return (
            tables
            if with_mistyped
            else {name: df.drop(MISTYPED) for name, df in tables.items()}
        )

    def profile(self) -> DataFrame:
        """Return each landing table's ingest date, row count and null count. Empty before the first load."""
        landed_date = self._store.current().notes.get("ingest_date")
        if landed_date is None:
            return create_small_df(self.spark, [], _PROFILE_SCHEMA)
        return profile_tables(self.tables(with_mistyped=True)).selectExpr(
            "concat(source, '_', entity) AS table_name",
            f"{day_literal(date.fromisoformat(landed_date))} AS ingest_date",
            "row_count",
            "null_cells",
        )


def profile_tables(tables: Tables) -> DataFrame:
    """Count the rows and null cells of each of the eight entities. Mistyped values don't count as null."""
    spark = tables[ENTITIES[0].name].sparkSession
    mistyped_count_expr = f"nvl2({MISTYPED}, size(json_object_keys({MISTYPED})), 0)"
    null_counts = (
        tables[entity.name].selectExpr(
            f"{quoted(entity.source)} AS source",
            f"{quoted(entity.name)} AS entity",
            " + ".join(f"int({field} IS NULL)" for field in entity.fields)
            + f" - {mistyped_count_expr if MISTYPED in tables[entity.name].columns else 0} AS null_cells",
        )
        for entity in ENTITIES
    )
    entity_keys = [(entity.source, entity.name) for entity in ENTITIES]
    all_entities = create_small_df(spark, entity_keys, "source string, entity string")
    return summarize(
        union_all([*null_counts, all_entities]),
        ["source", "entity"],
        "count(null_cells) AS row_count",
        "coalesce(sum(null_cells), 0) AS null_cells",
    )

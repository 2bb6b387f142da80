"""A refresh for sites that deliver CSV exports, with optional supplemental CRM and finance files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import (
    CLAIMS,
    ENTITIES,
    PAYERS,
    PROFILE_HISTORY,
    REFERRALS,
    Entity,
)
from visitmart.operators.frames import Tables, create_small_df, summarize, union_all
from visitmart.operators.json_text import with_sorted_keys
from visitmart.plans.refresh import StageOutcome
from visitmart.plans.tolerant import TolerantRefresh
from visitmart.session import run_concurrently
from visitmart.sources.csv_exports import LAYOUTS, Exports, write_entities
from visitmart.sources.delivery import from_entity_files
from visitmart.sources.entity_files import EntityFiles
from visitmart.sources.supplements import Supplements
from visitmart.storage.scratch import materialize
from visitmart.storage.tables import TableStore

logger = logging.getLogger(__name__)

_MIN_EFFECTIVE_DATE = "0001-01-01"
_REJECTED_FILES_TABLE = "rejected_files"
_NON_EXPORTED_ENTITIES = (PROFILE_HISTORY, REFERRALS, PAYERS, CLAIMS)


class ExportRefresh(TolerantRefresh):
    """A tolerant refresh preceded by an ``import_exports`` stage, which writes the entities under ``imported``.

    That stage counts the rejected files and lists them in the ``rejected_files`` table there. It fails if
    an entity has no file, or more than ``max_lost_share`` of its files are rejected. An import that differs
    from the date's stored snapshot fails ingestion unless ``overwrite`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: date,
        exports: Exports,
        supplements: Supplements | None = None,
        **options: Any,
    ):
        self._imported = EntityFiles(spark, f"{root}/imported", lines_only=True)
        self._exports = exports
        self._supplements = supplements
        super().__init__(spark, root, day, from_entity_files(self._imported), **options)

    def rejected_files(self) -> DataFrame:
        """Return the ``entity`` and ``file`` of each file rejected by the latest import."""
        return TableStore(self.spark, self._imported.root.uri).read(
            _REJECTED_FILES_TABLE
        )

    def _stages(self) -> dict[str, Callable[[], StageOutcome]]:
        return {"import_exports": self._import, **super()._stages()}

    def _import(self) -> StageOutcome:
        files = {layout.entity.name: self._exports.files(layout) for layout in LAYOUTS}
        if self._supplements:
            files |= {
                entity.name: self._supplements.files(entity)
                for entity in _NON_EXPORTED_ENTITIES
            }
        status_df = materialize(
            union_all(
                df.selectExpr(f"'{name}' AS entity", "*") for name, df in files.items()
            )
        )
        report_store = TableStore(self.spark, self._imported.root.uri)
        rejected = report_store.write(
            _REJECTED_FILES_TABLE, status_df.filter("NOT accepted").drop("accepted")
        )
        report_store.publish([rejected], ingest_date=self.day.isoformat())
        if rejected.rows_written:
            logger.warning(
                "%d files were rejected; see %s",
                rejected.rows_written,
                report_store.root / _REJECTED_FILES_TABLE,
            )

        rejection_rates = dict.fromkeys(files, 1.0) | dict(
            summarize(status_df, ["entity"], "avg(int(NOT accepted))").collect()
        )
        if passed := self._within_limit("files", rejection_rates):
            self._write_entities()
        return StageOutcome(passed, rejected.rows_written)

    def _write_entities(self) -> None:
        clinical_tables = write_entities(self._exports, self._imported)

        def write_entity(entity: Entity) -> None:
            if self._supplements:
                self._imported.write_text(entity, self._supplements.records(entity))
            else:
                self._imported.write(
                    entity,
                    _build_placeholder_entity(self.spark, entity, clinical_tables),
                )

        run_concurrently(self.spark, write_entity, _NON_EXPORTED_ENTITIES)

    def _ingest(self) -> StageOutcome:
        if (
            not self._overwrite
            and self._lake.has_snapshot(self.day)
            and self._import_has_changed()
        ):
            logger.error(
                "the exports differ from the stored snapshot of %s; overwrite it to use them",
                self.day,
            )
            return StageOutcome(passed=False)
        return super()._ingest()

    def _import_has_changed(self) -> bool:
        """Compare the import with the snapshot by summing record hashes, which is independent of file layout."""
        digest_dfs = []
        for entity in ENTITIES:
            digest_expr = (
                f"CAST(xxhash64('{entity.name}', record) AS decimal(19)) AS digest"
            )
            imported_df = with_sorted_keys(self._imported.read_text(entity), "record")
            stored_df = self._lake.read_text(entity, [self.day])
            digest_dfs += [
                imported_df.selectExpr(digest_expr),
                stored_df.selectExpr(f"-{digest_expr}"),
            ]
        return bool(union_all(digest_dfs).selectExpr("sum(digest)").first()[0])


def _build_placeholder_entity(
    spark: SparkSession, entity: Entity, clinical_tables: Tables
) -> DataFrame:
    """Build the minimal CRM or finance rows that the fact tables need when an export has no supplements.

    Each patient gets one always-valid profile version, and each payer referenced by an encounter
    gets one row. All other attributes are null, and there are no referrals or claims.
    """
    patient_ids_df = (
        clinical_tables["patients"].select("patient_id").dropna().distinct()
    )
    placeholders = {
        PROFILE_HISTORY: [
            patient_ids_df.selectExpr(
                "*", f"'{_MIN_EFFECTIVE_DATE}' AS effective_from", "true AS is_current"
            )
        ],
        PAYERS: [clinical_tables["encounters"].select("payer_id").dropna().distinct()],
    }
    return union_all(
        [
            create_small_df(spark, [], entity.landed_schema),
            *placeholders.get(entity, []),
        ]
    )

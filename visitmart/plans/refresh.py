"""The quality-gated daily refresh, from a source to a published warehouse.

Layout under the output root::

    lake/                     raw snapshots and manifests
    landing/                  the landing tables
    warehouse/                the ten tables of each successful date; read with ``get_published_warehouse``
    warehouse/reporting/      stable names for the ten current tables, for external tools
    runs/ingest_date=D/ID/    quality reports, run summary and step checkpoints for one snapshot
    ready_for_refresh=D       written last, and only if every stage passed

An interrupted run can simply be restarted. Until then, readers see the last published warehouse.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from visitmart.operators.frames import Tables
from visitmart.plans.journal import Journal
from visitmart.quality import gates
from visitmart.quality.report import (
    GateFailed,
    Report,
    write_model_test_report,
    write_report,
)
from visitmart.sources.delivery import Source
from visitmart.sources.lake import RawLake
from visitmart.sources.landing import AUDIT_TABLE, LandingZone, MalformedSnapshot
from visitmart.storage.location import Location
from visitmart.storage.tables import StoredTable, TableStore
from visitmart.warehouse.build import stored_star, write_tables
from visitmart.warehouse.serving import publish_warehouse
from visitmart.warehouse.star import TABLES, Star

logger = logging.getLogger(__name__)

STAGE_SCHEMA = "stage_no int, stage string, status string, observed bigint"

_READY_MARKER_PREFIX = "ready_for_refresh="


class StageOutcome(NamedTuple):
    """Whether a stage passed, and its count of rows or tables processed or, for a quality gate, failed checks."""

    passed: bool
    observed: int | None = None


class StageResult(NamedTuple):
    """A stage's position in the run and its status: 'pass', 'fail' or 'skipped'."""

    stage_no: int
    stage: str
    status: str
    observed: int | None


class RefreshFailed(GateFailed):
    """Raised when a stage fails, so nothing is published. ``stages`` holds the result of each stage."""

    def __init__(self, day: date, stages: Sequence[StageResult]):
        failed_stage = next(
            result.stage for result in stages if result.status == "fail"
        )
        super().__init__(f"the refresh of {day} failed at {failed_stage}")
        self.stages = stages


class PublishedWarehouse(NamedTuple):
    """A published warehouse and the date of the snapshot that it was built from."""

    ingest_date: date
    star: Star


def get_published_warehouse(
    spark: SparkSession, root: str, day: date | None = None
) -> PublishedWarehouse | None:
    """Return the warehouse published under ``root`` for a date, by default the latest, or None if there is none."""
    store = TableStore(spark, f"{root}/warehouse", tag=day and day.isoformat())
    version = store.current()
    if "ingest_date" not in version.notes:
        return None
    return PublishedWarehouse(
        date.fromisoformat(version.notes["ingest_date"]),
        stored_star(store, version.tables.values(), {}),
    )


def list_published_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the dates that have a ready marker, in order."""
    markers = (
        name
        for name in Location(spark, root).names()
        if name.startswith(_READY_MARKER_PREFIX)
    )
    return [
        date.fromisoformat(name.removeprefix(_READY_MARKER_PREFIX)) for name in markers
    ]


def ensure_snapshots(
    lake: RawLake, source: Source | None, dates: Sequence[date], overwrite: bool
) -> list[date]:
    """Ingest missing snapshots, or all of them with ``overwrite``, and return the dates ready to refresh."""
    reused_dates = (
        [] if source and overwrite else [day for day in dates if lake.has_snapshot(day)]
    )
    if source and reused_dates:
        logger.warning(
            "reusing the snapshot of %s; overwrite it to read the source",
            ", ".join(map(str, reused_dates)),
        )
    pending_dates = [day for day in dates if day not in reused_dates]
    return reused_dates + (
        lake.ingest(source, pending_dates, overwrite)
        if source and pending_dates
        else []
    )


class Refresh:
    """The refresh pipeline for one date. Without a source, the date's snapshot must already be in the lake.

    An existing snapshot is reused, with a warning, unless ``overwrite`` is set. In that case a complete
    delivery replaces it and everything is rebuilt, while an incomplete one fails and changes nothing.

    ``on_step`` is called as soon as each step is checkpointed. A new ``label`` forces a full
    rebuild from the raw snapshot, which is needed after a change to the models.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: date,
        source: Source | None = None,
        on_step: Callable[[str], None] = lambda step: None,
        label: str = "",
        overwrite: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.day = day
        self.results: list[StageResult] = []
        self._source = source
        self._on_step = on_step
        self._label = label
        self._overwrite = overwrite
        self._lake = RawLake(spark, (self.root / "lake").uri)
        self._landing = LandingZone(spark, (self.root / "landing").uri)
        self._warehouse = TableStore(spark, (self.root / "warehouse").uri)

    def run(self) -> list[StageResult]:
        """Run all stages, and raise ``RefreshFailed`` if one fails."""
        if any(result.status == "fail" for result in self.advance()):
            raise RefreshFailed(self.day, self.results)
        return self.results

    def advance(self, through: str = "publish") -> list[StageResult]:
        """Run the remaining stages up to and including ``through``. Stages after a failure are skipped."""
        stages = self._stages()
        for name in list(stages)[len(self.results) : list(stages).index(through) + 1]:
            status, observed = "skipped", None
            if all(result.status == "pass" for result in self.results):
                passed, observed = stages[name]()
                status = "pass" if passed else "fail"
            logger.info("%s %s: %s (%s)", self.day, name, status, observed)
            self.results.append(
                StageResult(len(self.results) + 1, name, status, observed)
            )
        return self.results

    def prepare_landing(self) -> None:
        """Write the landing tables in advance, leaving the load stage to publish them or report a failure."""
        if self._lake.has_snapshot(self.day):
            with suppress(MalformedSnapshot):
                self._landed_tables()

    @cached_property
    def run_folder(self) -> Location:
        """The run directory. Only runs with the same manifest, stages and label share it and its checkpoints."""
        identity = [self._lake.manifest(self.day), list(self._stages()), self._label]
        digest = hashlib.sha256(json.dumps(identity).encode()).hexdigest()
        return self.root / "runs" / f"ingest_date={self.day}" / digest[:16]

    def _stages(self) -> dict[str, Callable[[], StageOutcome]]:
        return {
            "ingest_snapshot": self._ingest,
            "load_snapshot": self._load,
            "staging_checks": self._check_staging,
            "warehouse_build": self._build,
            "model_tests": self._test_models,
            "mart_checks": self._check_marts,
            "publish": self._publish,
        }

    def _ingest(self) -> StageOutcome:
        if not ensure_snapshots(self._lake, self._source, [self.day], self._overwrite):
            return StageOutcome(passed=False)
        return StageOutcome(
            True, sum(entry["row_count"] for entry in self._lake.manifest(self.day))
        )

    def _load(self) -> StageOutcome:
        try:
            tables = self._landed_tables()
        except MalformedSnapshot as error:
            logger.error("%s", error)
            return StageOutcome(passed=False)
        if not self._is_superseded():
            self._landing.publish(tables, self.day)
        return StageOutcome(True, sum(self._landed_counts().values()))

    def _check_staging(self) -> StageOutcome:
        return self._gate("staging_checks", self._staging_report)

    def _build(self) -> StageOutcome:
        if unreadable_counts := self._unreadable_rows():
            logger.error(
                "%s has rows with unreadable values: %s", self.day, unreadable_counts
            )
            return StageOutcome(passed=False)
        return StageOutcome(
            True, sum(table.rows_written for table in self._built.values())
        )

    def _test_models(self) -> StageOutcome:
        failing_rows_path = (self.run_folder / "failing_rows").uri
        return self._gate(
            "model_tests",
            lambda path: write_model_test_report(self._star, path, failing_rows_path),
        )

    def _check_marts(self) -> StageOutcome:
        return self._gate(
            "mart_checks",
            lambda path: write_report(gates.mart_checks(self._star), path),
        )

    def _publish(self) -> StageOutcome:
        day = self.day.isoformat()
        TableStore(self.spark, self._warehouse.root.uri, tag=day).publish(
            self._built.values(), ingest_date=day
        )
        if not self._is_superseded():
            publish_warehouse(self._warehouse, self._built.values(), ingest_date=day)
        summary_path = self.run_folder / "summary.json"
        summary_path.write_json(
            {
                "ingest_date": day,
                "finished_at_utc": datetime.now(UTC).isoformat(timespec="seconds"),
                "stages": {result.stage: result.status for result in self.results},
                "landed_rows": self._landed_counts(),
                "warehouse_rows": {
                    name: table.rows_written for name, table in self._built.items()
                },
            }
        )
        (self.root / f"{_READY_MARKER_PREFIX}{self.day}").write_text(
            f"{summary_path}\n"
        )
        return StageOutcome(True, len(self._built))

    def _is_superseded(self) -> bool:
        """Check for a newer published date. Older dates publish by date tag only, so readers never roll back."""
        return (
            self._warehouse.current().notes.get("ingest_date", "")
            > self.day.isoformat()
        )

    def _gate(self, name: str, run_checks: Callable[[str], Report]) -> StageOutcome:
        """Run a quality gate. Only a passing gate is checkpointed, so a failed one is retried on every run."""
        if name in self._journal:
            return StageOutcome(True, 0)
        failure_count = len(run_checks((self.run_folder / f"{name}.json").uri).failed())
        if not failure_count:
            self._journal.record(name)
        return StageOutcome(not failure_count, failure_count)

    def _staging_report(self, path: str) -> Report:
        return write_report(
            gates.staging_checks(self._landed, self._landed[AUDIT_TABLE], self.day),
            path,
        )

    def _landed_tables(self) -> list[StoredTable]:
        return self._journal.once(
            "landing", lambda: self._landing.write(self._lake, self.day)
        )

    def _landed_counts(self) -> dict[str, int]:
        return {
            table.name: table.rows_written
            for table in self._landed_tables()
            if table.name != AUDIT_TABLE
        }

    def _unreadable_rows(self) -> dict[str, int]:
        return {
            table.name: table.flagged
            for table in self._landed_tables()
            if table.flagged
        }

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.run_folder / "steps", self._on_step)

    @cached_property
    def _landed(self) -> Tables:
        return self._landing.tables(self._landed_tables())

    @property
    def _inputs(self) -> Tables:
        """The tables that the warehouse is built from."""
        return self._landed

    @cached_property
    def _built(self) -> dict[str, StoredTable]:
        journal = self._journal
        completed = {
            name: journal.tables(name)[0] for name in TABLES if name in journal
        }
        return write_tables(
            self._warehouse,
            self._inputs,
            completed,
            lambda table: journal.record(table.name, [table]),
        )

    @cached_property
    def _star(self) -> Star:
        return stored_star(self._warehouse, self._built.values(), self._inputs)

"""Predefined ingestion queries over a directory of input tables. Queries that write use a scratch directory."""

from __future__ import annotations

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from visitmart.session import run_concurrently
from visitmart.sources import csv_exports, manifests
from visitmart.sources.delivery import from_page_log, list_recorded_dates
from visitmart.sources.folder import DEFAULT_SNAPSHOT_DATE, InputFolder, read_table
from visitmart.sources.lake import RawLake
from visitmart.sources.landing import LandingZone, profile_tables
from visitmart.sources.page_log import PageLog
from visitmart.sources.retention import purge_inactive_patients
from visitmart.sources.schema_drift import profile_fields
from visitmart.storage.scratch import create_scratch_dir


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of complete API pulls, deduplicating retries. Incomplete pulls are reported and skipped."""
    page_log = PageLog(read_table(spark, data_dir, "api_pages"))
    write_report = partial(
        page_log.report_broken_pulls, f"{create_scratch_dir(spark, 'pulls')}/broken"
    )
    _, records = run_concurrently(spark, call, [write_report, page_log.records])
    return records


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which API pulls are complete, and the resume offset of each incomplete pull."""
    return PageLog(read_table(spark, data_dir, "api_pages")).audit()


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, missing and null source fields per snapshot and entity."""
    return profile_fields(PageLog(read_table(spark, data_dir, "api_pages")).records())


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every complete date in the API log into a raw lake and return the manifest entries."""
    responses = read_table(spark, data_dir, "api_pages")
    lake = RawLake(spark, create_scratch_dir(spark, "lake"))
    lake.ingest(from_page_log(responses), list_recorded_dates(responses))
    return lake.manifest_history().selectExpr(
        "ingest_date", "* EXCEPT (ingest_date, ingested_at_utc)"
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest complete snapshot, overwrite it with the latest, and profile the landing tables."""
    responses = read_table(spark, data_dir, "api_pages")
    root = create_scratch_dir(spark, "landing")
    lake = RawLake(spark, f"{root}/lake")
    landing = LandingZone(spark, f"{root}/landing")
    dates = lake.ingest(from_page_log(responses), list_recorded_dates(responses))
    for day in sorted({*dates[:1], *dates[-1:]}):
        landing.load(lake, day)
    return landing.profile()


def retention_purge(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 9, 14)
) -> DataFrame:
    """Ingest the API log into a raw lake, purge patients inactive since the cutoff, and return the purge counts."""
    responses = read_table(spark, data_dir, "api_pages")
    root = create_scratch_dir(spark, "retention")
    lake = RawLake(spark, f"{root}/lake")
    lake.ingest(from_page_log(responses), list_recorded_dates(responses))
    return purge_inactive_patients(lake, cutoff_date, holding=f"{root}/holding")


def entity_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and null cells of each landed entity."""
    return profile_tables(InputFolder(spark, data_dir))


def latest_manifest(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Return each entity's latest manifest entry for a date."""
    return manifests.get_latest_entries(
        read_table(spark, data_dir, "ingestion_manifest"), day
    )


def previous_manifest(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Return each entity's latest manifest entry before a date, the baseline for its volume check."""
    return manifests.get_previous_entries(
        read_table(spark, data_dir, "ingestion_manifest"), day
    )


def previous_manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's row count with the previous one, flagging ratios below 0.5 or above 2."""
    return manifests.compute_volume_drift(
        read_table(spark, data_dir, "ingestion_manifest")
    )


def _exports(spark: SparkSession, data_dir: str) -> csv_exports.ExportTable:
    return csv_exports.ExportTable(read_table(spark, data_dir, "csv_exports"))


def csv_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized patient records from the CSV exports."""
    return csv_exports.normalize(_exports(spark, data_dir), csv_exports.PATIENT_LAYOUT)


def csv_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized clinic records from the CSV exports."""
    return csv_exports.normalize(_exports(spark, data_dir), csv_exports.CLINIC_LAYOUT)


def csv_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized provider records from the CSV exports."""
    return csv_exports.normalize(_exports(spark, data_dir), csv_exports.PROVIDER_LAYOUT)


def csv_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized encounter records from the CSV exports."""
    return csv_exports.normalize(
        _exports(spark, data_dir), csv_exports.ENCOUNTER_LAYOUT
    )


def import_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports as the four clinical entities and return the written row counts."""
    return csv_exports.import_exports(
        spark, _exports(spark, data_dir), create_scratch_dir(spark, "import")
    )

"""Raw data lake storing a full, uncast JSON Lines snapshot of every entity per date, plus a manifest.

    raw/SOURCE/ENTITY/ingest_date=YYYY-MM-DD/part-*.gz
    _manifests/ingest_date=YYYY-MM-DD/manifest.jsonl

The manifest is written last and acts as the commit marker: a date is ingested if and only if it has one.
Files are gzipped because JSON Lines repeats every key in every record. Uncompressed files can also be read:
manifest counts and checksums always describe the uncompressed UTF-8 text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitmart.entities import ENTITIES, Entity, find_entity
from visitmart.functions.dates import day_literal
from visitmart.functions.keys import ROW_HASH
from visitmart.functions.text import quoted
from visitmart.operators.frames import create_small_df, summarize, union_all
from visitmart.operators.json_text import with_sorted_keys
from visitmart.session import run_concurrently
from visitmart.sources.delivery import Source
from visitmart.sources.entity_files import FAIL_ON_MALFORMED
from visitmart.sources.folder import SCHEMAS
from visitmart.storage.location import Location, FolderReplacer

# Each file is loaded whole for hashing, so file size is capped.
RECORDS_PER_FILE = 100_000
MOST_FILE_BYTES = 256 << 20

_TEMP_DIR = "_temporary"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_EMPTY_STATS = {"row_count": 0, "byte_count": 0, "sha256": hashlib.sha256().hexdigest()}
_UNREADABLE_STATS = {"row_count": 0, "sha256": "unreadable"}
_NON_BLANK_LINE_PATTERN = r"([^ \t\r\n])[^\r\n]*+"
_OBJECT_KEY_PATTERN = r"(raw/[^/]+/[^/]+/ingest_date=[^/]+)/[^/]+$"
# Bypass Hadoop's local checksum check so a modified file is reported instead of failing the read.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_VERIFICATION_SCHEMA = (
    "source string, entity string, manifest_rows bigint, found_rows bigint,"
    " rows_match boolean, bytes_match boolean, digest_match boolean"
)


def object_key(entity: Entity, day: date) -> str:
    """Return a snapshot's partition directory, relative to the lake root."""
    return f"{_entity_key(entity)}/ingest_date={day}"


def _entity_key(entity: Entity) -> str:
    return f"raw/{entity.source}/{entity.name}"


def manifest_key(day: date) -> str:
    return f"_manifests/ingest_date={day}/manifest.jsonl"


class RawLake:
    """Raw snapshot storage under a local or object store root.

    ``synthetic_only`` is recorded in new manifests to indicate that the data describes no real people.
    """

    def __init__(self, spark: SparkSession, root: str, synthetic_only: bool = True):
        self.spark = spark
        self.root = Location(spark, root)
        self.synthetic_only = synthetic_only

    def has_snapshot(self, day: date) -> bool:
        return (self.root / manifest_key(day)).exists()

    def dates(self) -> list[date]:
        """Return the ingested dates in ascending order."""
        partition_dates = (
            date.fromisoformat(name.removeprefix("ingest_date="))
            for name in (self.root / "_manifests").names()
        )
        return [day for day in partition_dates if self.has_snapshot(day)]

    def leftovers(self) -> list[str]:
        """List orphaned directories: replaced snapshots and uncommitted output from interrupted runs."""
        ingested_partitions = {f"ingest_date={day}" for day in self.dates()}
        keys = list(FolderReplacer.WORKING_FOLDERS)
        for folder in map(_entity_key, ENTITIES):
            names = (_TEMP_DIR, *(self.root / folder).names())
            keys += [
                f"{folder}/{name}" for name in names if name not in ingested_partitions
            ]
        return [key for key in keys if (self.root / key).exists()]

    def ingest(
        self, source: Source, dates: Sequence[date], overwrite: bool = False
    ) -> list[date]:
        """Ingest the requested dates for which the source has complete data, and return those dates.

        Raises ``FileExistsError`` if a date already has a manifest, unless ``overwrite`` is set. Replaced
        snapshots and output from interrupted runs are moved aside, never merged or deleted. New dates are
        written in place; overwrites are staged first, so a failed write leaves the old snapshot intact.
        """
        if not overwrite and (
            existing_dates := [
                day.isoformat() for day in dates if self.has_snapshot(day)
            ]
        ):
            raise FileExistsError(f"already ingested: {', '.join(existing_dates)}")
        complete_dates, get_records = source(dates)
        if not complete_dates:
            return []

        replacer = FolderReplacer(self.root)
        is_replacing = any(map(self.has_snapshot, complete_dates))
        target_lake = (
            RawLake(self.spark, replacer.incoming.uri) if is_replacing else self
        )

        def write_entity(entity: Entity) -> None:
            # Otherwise Spark would commit a killed job's temporary task output along with the new output.
            replacer.set_aside(f"{_entity_key(entity)}/{_TEMP_DIR}")
            for day in () if is_replacing else complete_dates:
                replacer.set_aside(object_key(entity, day))
            target_lake.write_text(
                entity, with_sorted_keys(get_records(entity), "record"), complete_dates
            )

        run_concurrently(self.spark, write_entity, ENTITIES)
        for day in complete_dates if is_replacing else ():
            replacer.set_aside(manifest_key(day))
            for key in (object_key(entity, day) for entity in ENTITIES):
                replacer.install(target_lake.root / key, key)
        self._write_manifests(complete_dates)
        return list(complete_dates)

    def read(
        self, source: str, name: str, day: date, as_text: bool = False
    ) -> DataFrame:
        """Read one snapshot as ``ingest_date`` plus the entity's landed columns.

        Fails on malformed lines. Also fails on type mismatches, unless ``as_text`` reads all columns as strings.
        """
        entity = find_entity(source, name)
        folder = self.root / object_key(entity, day)
        if not folder.exists():
            raise FileNotFoundError(f"no snapshot at {folder}")
        reader = self.spark.read.schema(
            entity.text_schema if as_text else entity.landed_schema
        )
        records = reader.options(**FAIL_ON_MALFORMED).json(folder.uri)
        return records.selectExpr(f"{day_literal(day)} AS ingest_date", "*")

    def read_text(self, entity: Entity, dates: Sequence[date]) -> DataFrame:
        """Read each non-blank line for the given dates as ``ingest_date``, ``entity`` and the raw ``record``."""
        lines = self.spark.read.text(
            [(self.root / object_key(entity, day)).uri for day in dates]
        )
        ingest_date_expr = (
            "date(right(split_part(_metadata.file_path, '/', -2), 10)) AS ingest_date"
        )
        non_blank_lines = lines.filter(r"ltrim(' \t', value) <> ''")
        return non_blank_lines.selectExpr(
            ingest_date_expr, f"'{entity.name}' AS entity", "value AS record"
        )

    def write_text(
        self, entity: Entity, records: DataFrame, dates: Sequence[date]
    ) -> None:
        """Write ``record`` strings verbatim, partitioned by ``ingest_date``. The partitions must not exist yet."""
        observation = Observation()
        lines = records.select("ingest_date", "record").observe(
            observation, F.expr("max(octet_length(record)) AS longest")
        )
        writer = (
            lines.write.mode("append")
            .partitionBy("ingest_date")
            .option("maxRecordsPerFile", RECORDS_PER_FILE)
        )
        writer.options(**_GZIP_OPTIONS).text((self.root / _entity_key(entity)).uri)
        may_exceed_size_limit = (
            (observation.get["longest"] or 0) + 1
        ) * RECORDS_PER_FILE > MOST_FILE_BYTES
        for key in (object_key(entity, day) for day in dates):
            (self.root / key).make_folder()
            if may_exceed_size_limit:
                self._split_large_files(key)

    def write_manifest(self, day: date, entries: Iterable[dict]) -> None:
        (self.root / manifest_key(day)).commit_text(
            "".join(f"{json.dumps(entry)}\n" for entry in entries)
        )

    def manifest(self, day: date) -> list[dict]:
        """Return the manifest entries for a date."""
        if not self.has_snapshot(day):
            raise FileNotFoundError(f"{day} has no manifest in {self.root}")
        lines = (self.root / manifest_key(day)).read_text().split("\n")
        return [json.loads(line) for line in filter(str.strip, lines)]

    def manifest_history(self) -> DataFrame:
        """Return the manifest entries for all dates, with the ingestion time as a UTC ``timestamp_ntz``."""
        schema = SCHEMAS["ingestion_manifest"]
        manifests_dir = self.root / "_manifests"
        if not manifests_dir.exists():
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            schema.replace("timestamp_ntz", "string")
        ).options(**FAIL_ON_MALFORMED)
        entries = reader.json(manifests_dir.uri, recursiveFileLookup=True)
        return entries.withColumn(
            "ingested_at_utc", entries["ingested_at_utc"].cast("timestamp_ntz")
        )

    def profile(self, day: date) -> DataFrame:
        """Count the rows, distinct rows and null cells for each entity in a snapshot."""

        def compute_row_stats(entity: Entity) -> DataFrame:
            null_count_expr = " + ".join(
                f"int({field} IS NULL)" for field in entity.fields
            )
            entity_key_exprs = (
                f"'{entity.source}' AS source",
                f"'{entity.name}' AS entity",
            )
            records = self.read(entity.source, entity.name, day, as_text=True)
            return records.selectExpr(
                *entity_key_exprs,
                f"{ROW_HASH} AS digest",
                f"{null_count_expr} AS nulls",
            )

        all_entities = create_small_df(
            self.spark,
            [(e.source, e.name) for e in ENTITIES],
            "source string, entity string",
        )
        return summarize(
            union_all([all_entities, *map(compute_row_stats, ENTITIES)]),
            ["source", "entity"],
            "count(nulls) AS row_count",
            "count(DISTINCT digest) AS distinct_rows",
            "coalesce(sum(nulls), 0) AS null_cells",
        )

    def verify(self, day: date) -> DataFrame:
        """Recompute row counts, byte counts and checksums from the stored files and compare them to the manifest."""
        entries = self.manifest(day)
        keys = [
            object_key(find_entity(entry["source"], entry["entity"]), day)
            for entry in entries
        ]
        stats_by_key = self.measure(
            (key for key in set(keys) if (self.root / key).exists()),
            may_be_damaged=True,
        )
        rows = []
        for entry, key in zip(entries, keys):
            actual = stats_by_key.get(key, {})
            matches = (
                actual.get(metric) == entry[metric]
                for metric in ("row_count", "byte_count", "sha256")
            )
            rows.append(
                (
                    entry["source"],
                    entry["entity"],
                    entry["row_count"],
                    actual.get("row_count"),
                    *matches,
                )
            )
        return create_small_df(self.spark, rows, _VERIFICATION_SCHEMA)

    def _split_large_files(self, key: str) -> None:
        """Rewrite oversized files as one file per input split, since Spark only caps files by record count."""
        folder = self.root / key
        reader = self.spark.read.option("lineSep", "\n")
        file_sizes = summarize(
            reader.text(folder.uri),
            ["_metadata.file_name"],
            "sum(octet_length(value) + 1L) AS length",
        )
        if oversized_files := [
            name
            for name, _ in file_sizes.filter(f"length > {MOST_FILE_BYTES}").collect()
        ]:
            replacer = FolderReplacer(self.root)
            # Gzip is not splittable, so stage the files uncompressed first.
            staging_uri = replacer.incoming.uri
            reader.text([(folder / name).uri for name in oversized_files]).select(
                "value"
            ).write.text(staging_uri, compression="none")
            writer = (
                reader.text(staging_uri)
                .write.mode("append")
                .option("maxRecordsPerFile", RECORDS_PER_FILE)
            )
            writer.options(**_GZIP_OPTIONS).text(folder.uri)
            run_concurrently(
                self.spark,
                replacer.set_aside,
                (f"{key}/{name}" for name in oversized_files),
            )

    def _write_manifests(self, dates: Sequence[date]) -> None:
        stats_by_key = self.measure(
            object_key(entity, day) for day in dates for entity in ENTITIES
        )
        now = datetime.now(UTC).isoformat(timespec="seconds")
        for day in dates:
            common_fields = {
                "ingest_date": day.isoformat(),
                "ingested_at_utc": now,
                "synthetic_only": self.synthetic_only,
            }
            entries = (
                {
                    "source": entity.source,
                    "entity": entity.name,
                    **common_fields,
                    **stats_by_key[object_key(entity, day)],
                }
                for entity in ENTITIES
            )
            self.write_manifest(day, entries)

    def measure(
        self, keys: Iterable[str], may_be_damaged: bool = False
    ) -> dict[str, dict]:
        """Compute the non-blank line count, byte count and checksum of each partition directory.

        Executors read each file once. File checksums are bucketed by their first two hex digits, then sorted
        and hashed per bucket; the bucket checksums (at most 256) are combined the same way. A single checksum
        is not rehashed, so a single-file snapshot has the plain SHA-256 of its text. File names only determine
        the compression codec.

        A file that can't be decompressed fails the read unless ``may_be_damaged`` is set, in which case it
        contributes zero lines, its size on disk and a sentinel checksum that can't match any content.
        """
        stats_by_key = {key: {"object_key": key, **_EMPTY_STATS} for key in keys}
        if not stats_by_key:
            return stats_by_key
        folders = [(self.root / key).uri for key in stats_by_key]
        options = {**_NO_LOCAL_CHECKSUM_OPTIONS, "ignoreCorruptFiles": may_be_damaged}
        files = self.spark.read.load(folders, "text", wholetext=True, **options)
        file_stats = files.selectExpr(
            "_metadata.file_path AS path",
            "octet_length(value) AS byte_count",
            "sha2(value, 256) AS sha256",
            f"size(regexp_extract_all(value, {quoted(_NON_BLANK_LINE_PATTERN)})) AS row_count",
        )
        if may_be_damaged:
            all_files = self.spark.read.load(folders, "binaryFile", **options)
            file_stats = all_files.selectExpr(
                "_metadata.file_path AS path", "length"
            ).join(file_stats, "path", "left")
            file_stats = file_stats.withColumn(
                "byte_count", F.coalesce("byte_count", "length")
            ).fillna(_UNREADABLE_STATS)
        combined_checksum_expr = (
            "sha2(array_join(sort_array(collect_list(sha256)), ''), 256)"
        )
        agg_exprs = (
            "sum(row_count) AS row_count",
            "sum(byte_count) AS byte_count",
            f"IF(count(sha256) > 1, {combined_checksum_expr}, max(sha256)) AS sha256",
        )
        object_key_expr = (
            f"regexp_extract(path, {quoted(_OBJECT_KEY_PATTERN)}) AS object_key"
        )
        buckets = summarize(
            file_stats.filter("byte_count > 0"),
            [object_key_expr, "left(sha256, 2) AS bucket"],
            *agg_exprs,
        )
        totals = summarize(buckets, ["object_key"], *agg_exprs)
        return stats_by_key | {row.object_key: row.asDict() for row in totals.collect()}

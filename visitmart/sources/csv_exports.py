"""Normalize CSV exports from external clinical systems into the four clinical entities.

Exports arrive as a folder of files, or as a table with one row per file. Each file is parsed using
its own header, and only the columns that the warehouse needs are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import CLINICS, ENCOUNTERS, PATIENTS, PROVIDERS, Entity
from visitmart.functions.text import quoted
from visitmart.operators.frames import Tables, create_small_df, summarize, union_all
from visitmart.operators.sizing import repartition_small_input
from visitmart.session import run_concurrently
from visitmart.sources.entity_files import EntityFiles
from visitmart.storage.location import Location

_NUMBER_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"


@dataclass(frozen=True)
class CsvLayout:
    """Maps a CSV file type to an entity. ``fields`` are SQL expressions over its columns; empty cells are null."""

    file_name: str
    entity: Entity
    required: tuple[str, ...]
    fields: Mapping[str, str]
    optional: tuple[str, ...] = ()
    any_case: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional

    def accepts(self, header: list[str]) -> bool:
        return set(self.required) <= set(header)


# Imported records are expected to use the ID prefixes, defaults and constants below.
PATIENT_LAYOUT = CsvLayout(
    "patients.csv",
    PATIENTS,
    required=("Id", "BIRTHDATE", "GENDER"),
    fields={
        "patient_id": "'PAT-SYN-' || Id",
        "birth_date": "BIRTHDATE",
        "sex": "GENDER",
        "created_at": "BIRTHDATE || 'T00:00:00'",
    },
)
CLINIC_LAYOUT = CsvLayout(
    "organizations.csv",
    CLINICS,
    required=("Id", "NAME", "CITY", "STATE"),
    fields={
        "clinic_id": "'CLN-SYN-' || Id",
        "clinic_name": "NAME",
        "city": "CITY",
        "state": "STATE",
        "timezone": "'America/New_York'",
    },
)
PROVIDER_LAYOUT = CsvLayout(
    "providers.csv",
    PROVIDERS,
    required=("ID",),
    optional=("ORGANIZATION", "SPECIALITY"),
    any_case=True,
    fields={
        "provider_id": "'PRV-SYN-' || ID",
        "clinic_id": "'CLN-SYN-' || coalesce(ORGANIZATION, '')",
        "specialty": "coalesce(SPECIALITY, 'GENERAL PRACTICE')",
        "employment_type": "'synthea_source'",
        "weekly_capacity_hours": "32",
        "active_flag": "true",
    },
)
ENCOUNTER_LAYOUT = CsvLayout(
    "encounters.csv",
    ENCOUNTERS,
    required=("Id", "PATIENT", "PROVIDER", "ORGANIZATION", "START", "STOP"),
    optional=("PAYER", "ENCOUNTERCLASS", "BASE_ENCOUNTER_COST"),
    fields={
        "encounter_id": "'ENC-SYN-' || Id",
        "patient_id": "'PAT-SYN-' || PATIENT",
        "provider_id": "'PRV-SYN-' || PROVIDER",
        "clinic_id": "'CLN-SYN-' || ORGANIZATION",
        "payer_id": "'PAY-SYN-' || coalesce(PAYER, 'UNKNOWN')",
        "start_ts": "replace(START, 'Z', '+00:00')",
        "end_ts": "replace(STOP, 'Z', '+00:00')",
        "scheduled_duration_minutes": "60",
        "session_type": "coalesce(ENCOUNTERCLASS, 'encounter')",
        "status": "'completed'",
        "base_encounter_cost": (
            "CASE WHEN BASE_ENCOUNTER_COST IS NULL THEN 0D"
            f" WHEN BASE_ENCOUNTER_COST RLIKE {quoted(_NUMBER_PATTERN)} THEN try_cast(BASE_ENCOUNTER_COST AS double) END"
        ),
    },
)
LAYOUTS = (PATIENT_LAYOUT, CLINIC_LAYOUT, PROVIDER_LAYOUT, ENCOUNTER_LAYOUT)


class Exports(Protocol):
    """Interface for reading a set of exported CSV files."""

    def files(self, layout: CsvLayout) -> DataFrame:
        """Return one row per ``file`` for the layout; ``accepted`` is true if it has the required columns."""

    def cells(self, layout: CsvLayout) -> DataFrame:
        """Return the layout's columns for each record in the accepted files. Empty or missing values are null."""


class ExportFolder:
    """Reads exports from a folder, or a glob of folders, using Spark's CSV reader.

    Files with the same header are read together. Pass ``line_breaks_in_cells=False`` if there are no
    multiline values, so that large files can be split across tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, line_breaks_in_cells: bool = True
    ):
        self._spark = spark
        self._path = path
        self._line_breaks_in_cells = line_breaks_in_cells

    def files(self, layout: CsvLayout) -> DataFrame:
        validation_results = [
            (path, layout.accepts(header))
            for paths, _, header in self._open(layout)
            for path in paths
        ]
        return create_small_df(
            self._spark, validation_results, "file string, accepted boolean"
        )

    def cells(self, layout: CsvLayout) -> DataFrame:
        dfs = [
            create_small_df(
                self._spark, [], ", ".join(f"{name} string" for name in layout.columns)
            )
        ]
        for _, df, header in self._open(layout):
            if layout.accepts(header):
                column_indexes = (
                    (name, header.index(name))
                    for name in layout.columns
                    if name in header
                )
                dfs.append(
                    df.selectExpr(
                        *(
                            f"nullif(cell_{index}, '') AS {name}"
                            for name, index in column_indexes
                        )
                    )
                )
        return union_all(dfs)

    def _open(
        self, layout: CsvLayout
    ) -> Iterator[tuple[list[str], DataFrame, list[str]]]:
        """Yield the file paths, DataFrame and column names for each distinct header."""
        paths = [
            unquote(path)
            for path in self._spark.read.text(
                f"{self._path}/{layout.file_name}"
            ).inputFiles()
        ]
        paths_by_header = defaultdict(list)
        for path, raw_header in zip(
            paths, run_concurrently(self._spark, self._first_record, paths)
        ):
            paths_by_header[raw_header].append(path)
        for group_paths in paths_by_header.values():
            df = self._spark.read.csv(
                group_paths,
                header=True,
                escape='"',
                multiLine=self._line_breaks_in_cells,
            )
            header = [name.upper() if layout.any_case else name for name in df.columns]
            yield group_paths, df.toDF(
                *(f"cell_{index}" for index in range(len(header)))
            ), header

    def _first_record(self, path: str) -> bytes:
        return re.match(
            rb'[\r\n]*+(?:"[^"]*+"|[^\r\n])*+', Location(self._spark, path).read_start()
        )[0]


# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def _split_cells(record_expr: str) -> str:
    return f"regexp_extract_all({record_expr} || ',', {quoted(f'({_CELL_PATTERN}),')})"


def _unquote_cell(cell_expr: str) -> str:
    unquoted_expr = (
        f"""replace(substr({cell_expr}, 2, length({cell_expr}) - 2), '""', '"')"""
    )
    return f"""IF({cell_expr} LIKE '"%"', {unquoted_expr}, {cell_expr})"""


class ExportTable:
    """Reads exports from a table with ``file_id``, ``file_name`` and each file's full ``content``."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def files(self, layout: CsvLayout) -> DataFrame:
        return self._with_header(self._named(layout), layout).selectExpr(
            "string(file_id) AS file", "accepted"
        )

    def cells(self, layout: CsvLayout) -> DataFrame:
        accepted_df = self._with_header(
            repartition_small_input(self._named(layout), "file_id"), layout
        ).filter("accepted")
        index_exprs = ", ".join(
            f"int(array_position(header, {quoted(name)})) - 1 AS {name}"
            for name in layout.columns
        )
        records_df = accepted_df.selectExpr(
            f"struct({index_exprs}) AS place", "content"
        ).selectExpr(
            "place",
            f"posexplode(regexp_extract_all(content, {quoted(_RECORD_PATTERN)})) AS (line, record)",
        )
        cells_df = records_df.filter("line > 0").selectExpr(
            "place", f"{_split_cells('record')} AS cells"
        )
        selected_df = cells_df.selectExpr(
            *(f"get(cells, place.{name}) AS {name}" for name in layout.columns)
        )
        return selected_df.selectExpr(
            *(f"nullif({_unquote_cell(name)}, '') AS {name}" for name in layout.columns)
        )

    def _named(self, layout: CsvLayout) -> DataFrame:
        return self._files.filter(f"file_name = {quoted(layout.file_name)}")

    @staticmethod
    def _with_header(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
        name_expr = (
            f"upper({_unquote_cell('cell')})"
            if layout.any_case
            else _unquote_cell("cell")
        )
        header_expr = f"regexp_extract(content, {quoted(_RECORD_PATTERN)})"
        with_header_df = files_df.selectExpr(
            "file_id", r"ltrim('\uFEFF', content) AS content"
        ).selectExpr(
            "*",
            f"explode(array(transform({_split_cells(header_expr)}, cell -> {name_expr}))) AS header",
        )
        has_required_columns = " AND ".join(
            f"array_contains(header, {quoted(column)})" for column in layout.required
        )
        return with_header_df.selectExpr("*", f"{has_required_columns} AS accepted")


def normalize(exports: Exports, layout: CsvLayout) -> DataFrame:
    """Map the layout's CSV records to its entity's fields."""
    return exports.cells(layout).selectExpr(
        *(f"{expr} AS {field}" for field, expr in layout.fields.items())
    )


def write_entities(exports: Exports, output: EntityFiles) -> Tables:
    """Write the four clinical entities, overwriting existing data, and return them read back from storage."""

    def write_entity(layout: CsvLayout) -> tuple[str, DataFrame]:
        return layout.entity.name, output.write(
            layout.entity, normalize(exports, layout)
        )

    return dict(run_concurrently(output.spark, write_entity, LAYOUTS))


def import_exports(
    spark: SparkSession, exports: Exports, output_root: str
) -> DataFrame:
    """Write the normalized entities to ``output_root`` for ingestion.

    Returns per-entity counts of input files, rejected files, records written and distinct IDs.
    """
    written_tables = write_entities(exports, EntityFiles(spark, output_root))
    dfs = [
        create_small_df(spark, [(name,) for name in written_tables], "entity string")
    ]
    for layout in LAYOUTS:
        entity_expr = f"{quoted(layout.entity.name)} AS entity"
        dfs.append(exports.files(layout).selectExpr(entity_expr, "accepted"))
        dfs.append(
            written_tables[layout.entity.name].selectExpr(
                entity_expr, f"{layout.entity.id} AS id", "true AS is_record"
            )
        )
    return summarize(
        union_all(dfs),
        ["entity"],
        "count(accepted) AS file_count",
        "count_if(NOT accepted) AS rejected_files",
        "count(is_record) AS row_count",
        "count(DISTINCT id) AS distinct_ids",
    )

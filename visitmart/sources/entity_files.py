"""Entities stored as JSON files: ``SOURCE/ENTITY.json``, or any number of files in ``SOURCE/ENTITY/``.

Each file is either a JSON array of records or JSON Lines. Output is always written as JSON Lines,
because only that format can be split across tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES, Entity, find_entity
from visitmart.operators.frames import union_all
from visitmart.operators.json_text import json_array_elements
from visitmart.session import run_concurrently
from visitmart.storage.location import Location, FolderReplacer

# Spark would otherwise turn a malformed record into a row of nulls.
FAIL_ON_MALFORMED = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


class EntityFiles:
    """Reads and writes the JSON files of all entities under a root directory.

    Set ``lines_only`` if every file is JSON Lines, to avoid opening each one to detect its format.
    """

    def __init__(self, spark: SparkSession, root: str, lines_only: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self._lines_only = lines_only

    def missing(self) -> list[Entity]:
        """Return the entities that have neither a file nor a folder."""
        return [entity for entity in ENTITIES if self._find(entity) is None]

    def read(self, source: str, entity_name: str) -> DataFrame:
        """Read all records of an entity using its landing schema."""
        entity = find_entity(source, entity_name)
        array_paths, jsonl_paths = self._files_by_form(entity)
        return union_all(
            [
                self._reader(entity).json(array_paths, multiLine=True),
                self._reader(entity).json(jsonl_paths),
            ]
        )

    def read_text(self, entity: Entity) -> DataFrame:
        """Read all records of an entity as JSON strings in ``record``, preserving unknown fields."""
        array_paths, jsonl_paths = self._files_by_form(entity)
        elements_expr = json_array_elements(
            r"ltrim('\uFEFF', value)", options=FAIL_ON_MALFORMED
        )
        array_df = self.spark.read.text(array_paths, wholetext=True).selectExpr(
            f"explode({elements_expr}) AS record"
        )
        jsonl_df = (
            self.spark.read.text(jsonl_paths)
            .filter(r"value RLIKE r'\S'")
            .selectExpr("value AS record")
        )
        return union_all([array_df, jsonl_df])

    def write(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Overwrite the entity's folder with ``df`` and return the rows read back from storage."""
        folder = f"{entity.source}/{entity.name}"
        replacer = FolderReplacer(self.root)
        df.selectExpr(*entity.fields).write.json(
            replacer.incoming.uri, ignoreNullFields=False
        )
        replacer.install(replacer.incoming, folder)
        return self._reader(entity).json((self.root / folder).uri)

    def write_text(self, entity: Entity, records_df: DataFrame) -> None:
        """Overwrite the entity's folder with the single-line JSON strings in ``record``."""
        replacer = FolderReplacer(self.root)
        records_df.select("record").write.text(replacer.incoming.uri)
        replacer.install(replacer.incoming, f"{entity.source}/{entity.name}")

    def _reader(self, entity: Entity):
        return self.spark.read.schema(entity.landed_schema).options(**FAIL_ON_MALFORMED)

    def _find(self, entity: Entity) -> Location | None:
        candidates = (
            self.root / entity.source / name
            for name in (entity.name, f"{entity.name}.json")
        )
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def _files_by_form(self, entity: Entity) -> tuple[list[str], list[str]]:
        """Return the entity's JSON array paths and JSON Lines paths, detected by each file's first character."""
        location = self._find(entity)
        paths = [
            unquote(path)
            for path in self.spark.read.text(
                [location.uri] if location else []
            ).inputFiles()
        ]
        if not paths:
            raise FileNotFoundError(
                f"no files for {entity.source}/{entity.name} in {self.root}"
            )
        if self._lines_only:
            return [], paths
        first_bytes = run_concurrently(
            self.spark,
            lambda path: Location(self.spark, path).read_start().lstrip()[:1],
            paths,
        )
        array_paths, jsonl_paths = [], []
        for path, first_byte in zip(paths, first_bytes):
            (array_paths if first_byte == b"[" else jsonl_paths).append(path)
        return array_paths, jsonl_paths

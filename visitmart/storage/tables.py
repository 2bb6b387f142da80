"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory and becomes visible only when a small, numbered version file is
committed, so a job that fails at any point leaves the previous tables intact.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitmart.operators.frames import create_small_df, summarize, union_all
from visitmart.operators.skew import lookup_join
from visitmart.storage.location import Location

_COMPACTION_THRESHOLD = 4
# The default codec, Snappy, barely compresses hashed keys and ids.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``layers`` maps data directories to their row counts, oldest first.

    If ``key`` is set, a layer's rows replace all older rows with the same non-null key. ``flagged``
    is the number of rows in the last write that matched its ``flag`` condition. In a ``KeyedTable``,
    each layer is a single file whose min and max keys are in ``key_ranges``. Files that have not
    yet been sorted by key are listed in ``unordered``.
    """

    name: str
    schema: str
    layers: Mapping[str, int]
    key: str | None = None
    partition_by: Sequence[str] = ()
    flagged: int = 0
    key_ranges: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unordered: Sequence[str] = ()

    @property
    def rows_written(self) -> int:
        return sum(self.layers.values())

    def with_partitions(self, rewritten: StoredTable) -> StoredTable:
        """Return this table with the ``rewritten`` partitions replaced. Both must come from ``write_partitions``."""
        row_counts = {**self.layers, **rewritten.layers}
        latest_by_partition = {
            directory.partition("/")[2]: directory for directory in row_counts
        }
        return replace(
            self,
            layers={
                directory: row_counts[directory]
                for directory in latest_by_partition.values()
            },
        )


@dataclass(frozen=True)
class Version:
    """A published snapshot of the store. Version 0 is the empty store."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class TableStore:
    """A directory of tables that supports a single writer and concurrent readers.

    A ``tag`` selects a separate version history over the same data directories, such as one per date.
    """

    def __init__(self, spark: SparkSession, root: str, tag: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self._versions = self.root / "_tags" / tag if tag else self.root / "_versions"

    def current(self) -> Version:
        """Return the latest published version, using exponential search to stay fast on long histories."""
        number, step = 0, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return Version()
        metadata = self._version_file(number).read_json()
        return Version(
            number,
            {table["name"]: StoredTable(**table) for table in metadata["tables"]},
            metadata["notes"],
        )

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        tables = self.current().tables
        if name not in tables:
            raise FileNotFoundError(f"no table {name} is published in {self.root}")
        return self.scan(tables[name])

    def write(
        self,
        name: str,
        df: DataFrame,
        key: str | None = None,
        partition_by: Sequence[str] = (),
        flag: str = "false",
    ) -> StoredTable:
        """Write rows to a new directory, counting them in the same pass. They are not visible until published."""
        write_dir = f"write={uuid4().hex}"
        observation = Observation()
        writer = df.observe(
            observation,
            F.expr("count(*) AS written"),
            F.expr(f"count_if({flag}) AS flagged"),
        ).write
        writer.parquet(
            (self.root / name / write_dir).uri,
            partitionBy=list(partition_by) or None,
            compression=_COMPRESSION,
        )
        row_count, flagged_count = observation.get.values()
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        return StoredTable(
            name,
            schema,
            {write_dir: row_count} if row_count else {},
            key,
            tuple(partition_by),
            flagged_count,
        )

    def write_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> StoredTable:
        """Write individually replaceable partitions on a low-cardinality column, such as month."""
        table = self.write(name, df, partition_by=[partition_column])
        directory_expr = r"regexp_extract(_metadata.file_path, '(write=[^/]+/[^/]+)/[^/]+$') AS folder"
        row_counts = (
            summarize(self.scan(table), [directory_expr], "count(*)").collect()
            if table.layers
            else ()
        )
        return replace(table, layers=dict(sorted(row_counts)))

    def on_top(self, staged_table: StoredTable) -> StoredTable:
        """Add staged layers to the published table of the same name: an upsert if keyed, otherwise an append.

        Normally only the new rows are written. Layers are compacted once the newer ones together have as many
        rows as an older one, which keeps the layer count logarithmic and rarely rewrites large, old layers.
        """
        current_table = self.current().tables.get(staged_table.name)
        layers = [
            *(current_table.layers.items() if current_table else ()),
            *staged_table.layers.items(),
        ]
        if len(layers) > _COMPACTION_THRESHOLD:
            for start, (_, row_count) in enumerate(layers):
                if row_count <= sum(count for _, count in layers[start + 1 :]):
                    merged_df = self.scan(
                        replace(staged_table, layers=dict(layers[start:]))
                    )
                    layers[start:] = self.write(
                        staged_table.name,
                        merged_df,
                        staged_table.key,
                        staged_table.partition_by,
                    ).layers.items()
                    break
        return replace(staged_table, layers=dict(layers))

    def publish(
        self, tables: Iterable[StoredTable], *, keep_others: bool = True, **notes: Any
    ) -> None:
        """Atomically commit these tables, replacing any published tables with the same names."""
        version = self.current()
        merged_tables = {
            **(version.tables if keep_others else {}),
            **{table.name: table for table in tables},
        }
        metadata = {
            "tables": [asdict(table) for table in merged_tables.values()],
            "notes": notes,
        }
        self._version_file(version.number + 1).commit_text(json.dumps(metadata))

    def scan(self, table: StoredTable) -> DataFrame:
        """Read a published or staged table, merging layers on read if it has a key."""
        if table.key is None or len(table.layers) < 2:
            return self._read_folders(table, table.layers)
        layers_df = union_all(
            self._read_folders(table, [directory]).selectExpr(
                "*", f"{layer_index} AS _layer"
            )
            for layer_index, directory in enumerate(table.layers)
        )
        updated_keys_df = summarize(
            layers_df.filter("_layer > 0"), [table.key], "max(_layer) AS _last_layer"
        )
        return lookup_join(
            layers_df,
            updated_keys_df,
            table.key,
            "anti",
            condition="_layer < _last_layer",
        ).drop("_layer")

    def unused_folders(self, min_retained_tag: str = "") -> list[str]:
        """List directories not referenced by the current version of the store or of any tag >= ``min_retained_tag``.

        The result includes uncommitted writes from running jobs, so only expire old directories.
        """
        tags = [
            None,
            *(tag for tag in (self.root / "_tags").names() if tag >= min_retained_tag),
        ]
        versions = (
            TableStore(self.spark, self.root.uri, tag).current() for tag in tags
        )
        tables = (table for version in versions for table in version.tables.values())
        referenced_dirs = {
            (table.name, directory.split("/")[0])
            for table in tables
            for directory in table.layers
        }
        return [
            (self.root / name / directory).uri
            for name in self.root.names()
            for directory in (self.root / name).names()
            if directory.startswith("write=")
            and (name, directory) not in referenced_dirs
        ]

    def _read_folders(
        self, table: StoredTable, directories: Iterable[str]
    ) -> DataFrame:
        table_dir = self.root / table.name
        paths = [(table_dir / directory).uri for directory in directories]
        if not paths:
            return create_small_df(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            return (
                reader.option("basePath", table_dir.uri).parquet(*paths).drop("write")
            )
        return reader.parquet(*paths)

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"

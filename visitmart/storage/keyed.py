"""Range-partitioned tables with per-file min/max key statistics, so a batch can skip unrelated files."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterator
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.operators.frames import summarize, union_all
from visitmart.operators.skew import lookup_join
from visitmart.storage.scratch import materialize
from visitmart.storage.tables import StoredTable, TableStore


class KeyedTable:
    """A copy-on-write table in a store. Upserts rewrite the affected files, so reads are plain scans.

    Write methods return the table metadata for the caller to publish.
    """

    def __init__(self, store: TableStore, name: str, key: str):
        self._store = store
        self._name = name
        self._key = key

    def write(self, df: DataFrame) -> StoredTable:
        """Write rows sorted by key, salting with a row hash so that a hot key can span multiple files."""
        sorted_df = df.repartitionByRange(
            self._key, F.hash(*df.columns)
        ).sortWithinPartitions(self._key)
        return self._by_file(self._store.write(self._name, sorted_df))

    def files_named_by(self, batch_df: DataFrame) -> StoredTable:
        """Prune the published table to files whose key range contains a batch key. Null keys match no files."""
        table = self._store.current().tables.get(self._name) or StoredTable(
            self._name, batch_df.schema.toDDL(), {}
        )
        if not (key_ranges := dict(table.key_ranges)):
            return _restrict_to_files(table, ())

        def match_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys in (sorted(batch[0].drop_null().to_pylist()) for batch in batches):
                positions = (
                    (file, bisect_left(keys, min_key), max_key)
                    for file, (min_key, max_key) in key_ranges.items()
                )
                matched_files = [
                    file
                    for file, index, max_key in positions
                    if index < len(keys) and keys[index] <= max_key
                ]
                yield pa.record_batch({"file": pa.array(matched_files, pa.string())})

        files_df = (
            batch_df.select(self._key)
            .mapInArrow(match_ranges, "file string")
            .distinct()
        )
        return _restrict_to_files(table, {row.file for row in files_df.collect()})

    def upsert(self, updates_df: DataFrame, candidates: StoredTable) -> StoredTable:
        """Upsert rows by key. All existing rows with a matching key must be in the ``candidates`` files."""
        updates_df = materialize(updates_df)
        unchanged_df = lookup_join(
            self._store.scan(candidates),
            updates_df.select(self._key).distinct(),
            self._key,
            "anti",
        )
        return self._in_place_of(
            candidates, self.write(union_all([unchanged_df, updates_df]))
        )

    def append(self, df: DataFrame, candidates: StoredTable) -> StoredTable:
        """Append materialized rows, compacting them with some of the ``candidates`` files.

        Compaction includes all unsorted candidates, plus the smallest ones up to a total of ``df.count()`` rows.
        """
        files_by_size = sorted(candidates.layers, key=candidates.layers.get)
        row_budget = df.count()
        running_totals = accumulate(candidates.layers[file] for file in files_by_size)
        to_compact = _restrict_to_files(
            candidates,
            {
                file
                for file, total in zip(files_by_size, running_totals)
                if total <= row_budget
            }.union(candidates.unordered),
        )
        return self._in_place_of(
            to_compact, self.write(union_all([self._store.scan(to_compact), df]))
        )

    def adopt(self, staged_table: StoredTable, candidates: StoredTable) -> StoredTable:
        """Add rows that the store has already written under this table's name.

        If their keys match no existing files, the staged files are registered without a rewrite. Sorting
        is deferred until a later batch needs to read them.
        """
        if candidates.layers:
            return self.append(self._store.scan(staged_table), candidates)
        indexed_table = self._by_file(staged_table)
        return self._in_place_of(
            candidates, replace(indexed_table, unordered=list(indexed_table.layers))
        )

    def _by_file(self, table: StoredTable) -> StoredTable:
        """Return a newly written table's metadata with one layer and key range per file."""
        if not table.layers:
            return table
        (directory,) = table.layers
        file_expr = f"'{directory}/' || _metadata.file_name AS file"
        agg_exprs = "count(*)", f"min({self._key})", f"max({self._key})"
        file_stats = summarize(
            self._store.scan(table), [file_expr], *agg_exprs
        ).collect()
        key_ranges = {
            file: (min_key, max_key)
            for file, _, min_key, max_key in file_stats
            if min_key is not None
        }
        return replace(
            table,
            layers={file: count for file, count, _, _ in file_stats},
            key_ranges=key_ranges,
        )

    def _in_place_of(self, removed: StoredTable, added: StoredTable) -> StoredTable:
        table = self._store.current().tables.get(self._name, removed)
        unchanged = _restrict_to_files(
            table, table.layers.keys() - removed.layers.keys()
        )
        return replace(
            added,
            layers={**unchanged.layers, **added.layers},
            key_ranges={**unchanged.key_ranges, **added.key_ranges},
            unordered=[*unchanged.unordered, *added.unordered],
        )


def _restrict_to_files(table: StoredTable, files: Collection[str]) -> StoredTable:
    return replace(
        table,
        layers={file: count for file, count in table.layers.items() if file in files},
        key_ranges={
            file: bounds for file, bounds in table.key_ranges.items() if file in files
        },
        unordered=[file for file in table.unordered if file in files],
    )

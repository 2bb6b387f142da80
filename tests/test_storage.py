from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.rows import to_sorted_tuples, collect_tuples
from visitmart.operators.frames import create_small_df
from visitmart.storage.keyed import KeyedTable
from visitmart.storage.location import Location
from visitmart.storage.scratch import create_scratch_dir
from visitmart.storage.tables import TableStore

SCHEMA = "id string, amount int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def test_writes_are_not_visible_until_published(spark, store):
    initial_table = store.write("t", create_small_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.publish([initial_table])
    snapshot_df = store.read("t")

    empty_table = store.write("t", create_small_df(spark, [], SCHEMA))
    assert collect_tuples(store.read("t")) == [("a", 1)]
    store.publish([empty_table])
    assert (collect_tuples(store.read("t")), store.read("t").columns) == (
        [],
        ["id", "amount"],
    )
    assert collect_tuples(snapshot_df) == [("a", 1)]
    assert len(store.unused_folders()) == 2


def test_upserts_replace_all_rows_per_key_and_limit_layer_count(spark, store):
    expected = [*((f"k{n % 40}", n) for n in range(80)), (None, -1)]
    store.publish(
        [store.write("t", create_small_df(spark, expected, SCHEMA), key="id")]
    )
    (base_layer,) = store.current().tables["t"].layers
    for batch_id in range(7):
        updates = [(f"k{batch_id % 3}", 100 + batch_id), (None, batch_id)]
        store.publish(
            [
                store.on_top(
                    store.write("t", create_small_df(spark, updates, SCHEMA), key="id")
                )
            ]
        )
        expected = [row for row in expected if row[0] != updates[0][0]] + updates

    version = store.current()
    assert collect_tuples(store.read("t")) == to_sorted_tuples(expected)
    assert version.number == 8
    assert (
        base_layer in version.tables["t"].layers
        and len(version.tables["t"].layers) <= 4
    )


def test_compaction_preserves_appends_to_partitioned_table(spark, store):
    rows = [(f"k{n % 2}", n) for n in range(5)]
    for row in rows:
        store.publish(
            [
                store.on_top(
                    store.write(
                        "t", create_small_df(spark, [row], SCHEMA), partition_by=["id"]
                    )
                )
            ]
        )
    assert collect_tuples(store.read("t"), "id", "amount") == to_sorted_tuples(rows)
    assert len(store.current().tables["t"].layers) == 1


def test_keyed_upsert_rewrites_only_matching_files_and_reads_without_shuffle(
    large_scale, tmp_path, capsys
):
    store = TableStore(large_scale, str(tmp_path / "a store"))
    table = KeyedTable(store, "t", "id")
    rows = [*((f"k{n // 2:03d}", n) for n in range(400)), (None, -1)]
    store.publish([table.write(create_small_df(large_scale, rows, SCHEMA))])
    layers_before = store.current().tables["t"].layers

    updates = [("k001", 1000), ("k198", 1001), ("new", 1002), (None, 1003)]
    batch_df = create_small_df(large_scale, updates, SCHEMA)
    store.publish([table.upsert(batch_df, table.files_named_by(batch_df))])
    assert collect_tuples(store.read("t")) == to_sorted_tuples(
        [row for row in rows if row[0] not in ("k001", "k198")] + updates
    )
    assert (
        len(layers_before) == 4
        and len(layers_before.keys() & store.current().tables["t"].layers.keys()) == 2
    )
    store.read("t").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_late_keys_scan_only_matching_files_after_ten_appends(spark, store):
    table = KeyedTable(store, "t", "id")
    for batch_id in range(10):
        batch_df = create_small_df(
            spark, [(f"k{batch_id}{n}", batch_id) for n in range(10)], SCHEMA
        )
        matching_files = table.files_named_by(batch_df)
        assert not matching_files.layers
        store.publish([table.append(batch_df, matching_files)])
    late_df = create_small_df(spark, [("k05", 10), ("k95", 10)], SCHEMA)
    assert collect_tuples(
        store.scan(table.files_named_by(late_df)).select("amount").distinct()
    ) == [(0,), (9,)]
    assert store.read("t").count() == 100


def test_task_retry_does_not_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is made up for the test")

    table = store.write(
        "t", spark.range(0, 1000, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert (
        table.rows_written
        == store.scan(table).count()
        == store.scan(table).distinct().count()
        == 1000
    )


def test_committed_file_cannot_be_overwritten(spark, tmp_path):
    marker = Location(spark, str(tmp_path)) / "marker"
    marker.commit_text("first é")
    with pytest.raises(FileExistsError):
        marker.commit_text("second")
    assert marker.read_text() == "first é"


def test_scratch_dirs_are_unique_and_on_shared_storage(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    scratch_dirs = {create_scratch_dir(spark, "test") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith(checkpoint_dir) for path in scratch_dirs
    )

"""Tests for probes on inputs too large to aggregate in a single task's memory."""

from __future__ import annotations

import re
from hashlib import md5

import pytest

from tests.rows import to_sorted_tuples, collect_tuples
from visitmart.operators import probes
from visitmart.operators.frames import create_small_df
from visitmart.operators.probes import ColumnRef

KEYS = ColumnRef("parent", "key")
LINKS = ColumnRef("child", "parent_key")


@pytest.fixture(scope="module")
def session(spark):
    """Return a session configured to treat a few megabytes as a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "256k")
    return session


def make_skewed_tables(session, row_count: int) -> dict:
    """Build a parent table with unique keys and a child table with skewed foreign keys.

    A quarter of the foreign keys are null and another quarter share one orphan value.
    """
    ids_df = session.range(0, row_count, 1, 2)
    foreign_key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'unknown' ELSE md5(string(id)) END AS parent_key"
    return {
        "parent": ids_df.selectExpr("md5(string(id)) AS key"),
        "child": ids_df.selectExpr(foreign_key_expr),
    }


def test_aggregation_size_per_task_stays_constant_as_input_grows(session, capsys):
    suite = [
        probes.rows(KEYS),
        probes.duplicate_values_probe(KEYS),
        probes.null_probe(LINKS),
        probes.orphans(LINKS, KEYS, False),
    ]
    partition_counts = []
    for row_count in (1 << 17, 1 << 27):
        probes.count_probes(make_skewed_tables(session, row_count), suite).explain()
        _, shuffle, upstream_plan = capsys.readouterr().out.partition(
            "Exchange hashpartitioning"
        )
        assert shuffle and "Aggregate" not in upstream_plan
        partition_counts.append(int(re.search(r", (\d+)\)", upstream_plan)[1]))
    assert partition_counts[1] == partition_counts[0] << 10
    assert probes.count_probes(
        make_skewed_tables(session, 120_000), suite
    ).first().counts == [120_000, 0, 30_000, 30_000]


@pytest.mark.parametrize(
    ("size", "tasks"), [(1 << 21, 128), (1 << 22, 200), (1 << 24, 200), (1 << 25, 2048)]
)
def test_shuffle_exceeds_bypass_merge_threshold_only_to_avoid_oversized_partitions(
    session, capsys, size, tasks
):
    probes.count_probes(
        make_skewed_tables(session, size), [probes.orphans(LINKS, KEYS, False)]
    ).explain()
    assert (
        int(
            re.search(
                r"Exchange hashpartitioning.*?, (\d+)\)", capsys.readouterr().out
            )[1]
        )
        == tasks
    )


def test_itemize_probes_preserves_exact_failing_values_on_large_input(session, capsys):
    tables = make_skewed_tables(session, 120_000)
    existing_key = md5(b"7").hexdigest()
    # Synthetic orphan keys, including near matches of an existing key.
    orphan_keys = [
        existing_key.upper(),
        f"{existing_key}\n",
        f"{existing_key[:31]}\n",
        existing_key[:30],
        "0" * 32,
        "é" * 16,
        "",
    ]
    tables["parent"] = tables["parent"].union(
        create_small_df(session, [(existing_key,)], "key string")
    )
    tables["child"] = tables["child"].union(
        create_small_df(session, zip(orphan_keys), "parent_key string")
    )
    suite = {
        "repeated": probes.duplicate_values_probe(KEYS),
        "orphan": probes.orphans(LINKS, KEYS, True),
    }
    failures_df = probes.itemize_probes(tables, suite)

    failures_df.explain()
    assert (
        "Aggregate"
        not in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )
    hot_key_failures = [("orphan", None, 30_000), ("orphan", "unknown", 30_000)]
    expected = [
        ("repeated", existing_key, 1),
        *hot_key_failures,
        *(("orphan", value, 1) for value in orphan_keys),
    ]
    assert collect_tuples(
        failures_df, "name", "value", "row_count"
    ) == to_sorted_tuples(expected)

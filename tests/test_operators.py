from __future__ import annotations

import json
from random import Random

import pytest

from tests.rows import to_sorted_tuples, collect_tuples
from visitmart.operators import probes, skew
from visitmart.operators.chains import follow_chains
from visitmart.operators.components import connected_components
from visitmart.operators.frames import repeat_rows, create_small_df, summarize
from visitmart.operators.json_text import json_array_elements, with_sorted_keys
from visitmart.operators.probes import ColumnRef
from visitmart.operators.sizing import estimate_size_bytes, choose_join_hint
from visitmart.operators.skew import HotKeySampler, RangeSalt, lookup_join


@pytest.mark.parametrize("width", [1000, 8])
def test_follow_chains_matches_sequential_traversal(spark, width):
    rng = Random(3)
    links = {
        (chain, start): (
            rng.choice([start + rng.randint(1, 12)] * 25 + [None, -1]),
            rng.randrange(5),
        )
        for chain in range(20)
        for start in range(120)
        if rng.random() < 0.97
    }
    expected = []
    for chain in range(20):
        path, position, weight = [], 0, 0
        while (chain, position) in links:
            path.append((chain, position, weight))
            position, weight = (
                links[chain, position][0],
                weight + links[chain, position][1],
            )
        expected += [(*step, position is None) for step in path]

    rows = [(*node, *link) for node, link in links.items()]
    result_df = follow_chains(
        create_small_df(
            spark, rows, "chain int, start bigint, next bigint, weight bigint"
        ),
        ["chain"],
        119,
        width,
        fan_in=4,
    )
    assert collect_tuples(
        result_df, "chain", "start", "weight_before", "reaches_end"
    ) == to_sorted_tuples(expected)


def test_connected_components_span_partitions_and_long_chains(large_scale):
    rng = Random(5)
    nodes = [f"n{i}" for i in rng.sample(range(1000), 260)] + ["～", "\U0001f3e5"]
    chain = nodes[:200]
    star = nodes[200:260]
    pair = nodes[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert collect_tuples(
        connected_components(create_small_df(large_scale, edges, "a string, b string"))
    ) == to_sorted_tuples(expected)


@pytest.fixture(scope="module")
def skewed(large_scale):
    """Return a DataFrame in which a third of the keys are 0 and a sixth are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return large_scale.range(0, 6000, 1, 6).selectExpr("id", key_expr)


def test_sampler_detects_hot_keys(skewed):
    sampler = HotKeySampler(skewed, ["id", "key"])
    assert sampler.hot("key") == pytest.approx({0: 1 / 3, None: 1 / 6}, abs=0.03)
    assert sampler.hot("id") == {}


def test_sampler_detects_hot_keys_from_file_subset_of_large_table(
    large_scale, skewed, tmp_path, monkeypatch
):
    skewed.write.option("maxRecordsPerFile", 60).parquet(str(tmp_path / "table"))
    table_df = large_scale.read.parquet(str(tmp_path / "table")).selectExpr(
        "key + 1 AS key"
    )
    monkeypatch.setattr(skew, "MOST_BYTES_SAMPLED", estimate_size_bytes(table_df) // 3)
    for df in (table_df, table_df.union(table_df)):
        assert list(HotKeySampler(df, ["key"]).hot("key")) == [1, None]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(large_scale, skewed, how):
    lookup_df = create_small_df(
        large_scale,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d")],
        "key bigint, label string",
    )
    salted_df = lookup_join(skewed, lookup_df, "key", how, scatter=RangeSalt.by("id"))
    assert collect_tuples(salted_df) == collect_tuples(
        skewed.join(lookup_df, "key", how), *salted_df.columns
    )


def test_salting_balances_partitions(large_scale, skewed):
    lookup_df = large_scale.range(6000).selectExpr("id AS key").distinct()
    joined_df = lookup_join(
        skewed, lookup_df, "key", "left", scatter=RangeSalt.by("id")
    )
    partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        row.n
        for row in summarize(partition_ids_df, ["task"], "count(*) AS n").collect()
    ]
    assert max(partition_sizes) < 1.4 * 6000 / len(partition_sizes)


@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_duplicates_in_one_file_are_spread_across_partitions_on_either_join_side(
    large_scale, tmp_path, hot_side
):
    large_scale.range(0, 6000, 1, 1).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    ).write.parquet(str(tmp_path / "copies"))
    duplicates_df = large_scale.read.parquet(str(tmp_path / "copies"))
    unique_df = large_scale.range(6000).toDF("key")
    if hot_side == "rows":
        joined_df = lookup_join(duplicates_df, unique_df, "key")
    else:
        joined_df = lookup_join(
            unique_df,
            duplicates_df,
            "key",
            lookup_sources=[HotKeySampler(duplicates_df, ["key"])],
        )
    partition_sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2400


def test_only_small_lookups_are_broadcast(spark):
    terabyte = 1 << 40
    assert choose_join_hint(spark.range(1_000), terabyte) == "broadcast"
    assert (
        choose_join_hint(spark.range(1_000_000), other_bytes=8_000_000)
        == "shuffle_hash"
    )
    assert choose_join_hint(spark.range(3_000_000), terabyte) == "shuffle_hash"
    assert choose_join_hint(spark.range(10**9), terabyte) is None
    assert choose_join_hint(spark.range(10**9), other_bytes=1_000) == "merge"


def test_repeat_rows_distributes_large_counts_across_partitions(large_scale):
    df = create_small_df(
        large_scale,
        [("none", 0), ("one", 1), ("many", 750_001)],
        "name string, copies bigint",
    )
    repeated_df = repeat_rows(df, "copies").selectExpr(
        "name", "spark_partition_id() AS task"
    )
    counts_df = summarize(repeated_df, ["name"], "count(*)", "count(DISTINCT task) > 1")
    assert collect_tuples(counts_df) == [("many", 750_001, True), ("one", 1, False)]


def test_probes_count_nulls_duplicates_and_orphans(spark):
    tables = {
        "parent": create_small_df(
            spark, [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "id string"
        ),
        "child": create_small_df(
            spark, [("a",), ("x",), ("x",), (None,)], "parent_id string"
        ),
    }
    parent_key = ColumnRef("parent", "id")
    foreign_key = ColumnRef("child", "parent_id")
    expected = {
        probes.rows(parent_key): 6,
        probes.null_probe(foreign_key): 1,
        probes.surplus_rows_probe(parent_key): 4,
        probes.duplicate_values_probe(parent_key): 1,
        probes.duplicate_values_probe(parent_key, null_is_a_value=True): 2,
        probes.orphans(foreign_key, parent_key, null_is_an_orphan=True): 3,
        probes.orphans(foreign_key, parent_key, null_is_an_orphan=False): 2,
        probes.condition_probe("child", "parent_id > 'b'"): 2,
    }
    assert probes.count_probes(tables, list(expected)).first().counts == list(
        expected.values()
    )


def test_sorting_json_keys_preserves_values(spark):
    rng = Random(9)
    keys = [
        "a",
        "ab",
        "a b",
        "a!",
        "B",
        "_",
        "",
        ",",
        "x,",
        ',"a":',
        "{",
        "}",
        "]",
        '"',
        "\\",
        "東\n",
        "\x01",
    ]
    values = [*keys, None, True, -2, 1.5, [], [{"d": None, "c": 2}], {"b": 1, "a": 2}]
    records = [
        {key: rng.choice(values) for key in rng.sample(keys, rng.randrange(4))}
        for _ in range(3000)
    ]
    json_lines = [
        json.dumps(record, separators=separators)
        for record in records
        for separators in ((",", ":"), None)
    ]
    result_df = with_sorted_keys(
        create_small_df(
            spark, zip(json_lines, json_lines), "given string, text string"
        ),
        "text",
    )
    for original_json, sorted_json in result_df.collect():
        assert json.dumps(json.loads(sorted_json)) == json.dumps(
            json.loads(original_json), sort_keys=True
        )
        assert "\n" not in sorted_json


def test_sorting_json_keys_leaves_malformed_json_unchanged(spark):
    # Deliberately truncated JSON lines.
    lines = [("",), ("{",), ('{"b":1,"a":22',)]
    assert collect_tuples(
        with_sorted_keys(create_small_df(spark, lines, "text string"), "text")
    ) == to_sorted_tuples(lines)


def test_json_number_literals_are_preserved(spark):
    numbers = [
        "12345678901234567.89",
        "60.0",
        "12.50",
        "1e3",
        "1E+400",
        "-0",
        "-0.0",
        "0.00001",
        "10000000.0",
    ]
    numbers += ["9" * 45, *(f"{cents / 100}" for cents in range(0, 10**9, 999_983))]
    records = [
        f'{{"z":{number},"note":"1.10, \\"2.50]","a":[{{"y":{number},"x":null}}]}}'
        for number in numbers
    ]
    pages_df = create_small_df(
        spark,
        [(f'{{"total": 1, "records": [ {record} ]}}',) for record in records],
        "body string",
    )
    exploded_df = pages_df.selectExpr(
        f"explode({json_array_elements('body', 'records')}) AS record"
    )
    assert collect_tuples(exploded_df) == to_sorted_tuples(zip(records))
    expected = [
        f'{{"a":[{{"x":null,"y":{number}}}],"note":"1.10, \\"2.50]","z":{number}}}'
        for number in numbers
    ]
    assert collect_tuples(with_sorted_keys(exploded_df, "record")) == to_sorted_tuples(
        zip(expected)
    )

"""Allow or block pages using URL rules, falling back to link-based host reputation scores.

Trust propagates from trusted hosts along outgoing links, as in Gyöngyi et al., "Combating Web Spam with
TrustRank" (2004). Distrust propagates backwards from blocked hosts to the hosts that link to them, as in
Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.text import quoted
from visitmart.llm.runtime import freeing_shuffles, held_by_key, store
from visitmart.operators.frames import summarize, union_all
from visitmart.storage.scratch import materialize_with_metric

# Captures a link's host. Comments, scripts and styles match without capturing, so links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]++))"""
)
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

_SOURCE_KEY = ["is_trust", "host"]
ADJACENCY_KEY = [*_SOURCE_KEY, "part"]
# Each host gets one adjacency list per 256 neighbours.
_NUM_PARTS_SQL = "ceil(degree / 256)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a lowercase host, including its subdomains, and a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    *,
    min_distrust: float = 0.3,
    damping: float = 0.85,
    max_hops: int = 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict``, with its host's ``trust`` and ``distrust``.

    The host spans from the first '://' to the next '/', '?' or '#', with ASCII letters lowercased. The path
    spans from there to '?' or '#'. The longest matching rule applies, and block rules win ties. A page with
    no matching rule is blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow and block.
    ``seeds`` supplies additional seeds as a table of ``host``, ``trust`` and ``distrust``, of any size.

    A URL that is null or has no '://' yields an empty host and path, no links and the verdict 'allow'. Null
    HTML has no links. Every row is classified, including duplicates, and other columns are ignored.
    """
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict 'allow' or 'block'")
    input_df = pages.select(
        F.col(id_col), F.col(url_col).cast("string"), F.col(html_col).cast("string")
    )
    url_regex_args = f"coalesce(url, ''), {quoted('://([^/?#]*)([^?#]*)')}"
    link_hosts_sql = (
        f"array_remove(regexp_extract_all(html, {quoted(_LINK_PATTERN)}), '')"
    )
    parsed_df = input_df.toDF("id", "url", "html").selectExpr(
        "id",
        f"translate(regexp_extract({url_regex_args}, 1), {_UPPER}, {_LOWER}) AS host",
        f"regexp_extract({url_regex_args}, 2) AS path",
        f"array_distinct(transform({link_hosts_sql}, target -> translate(target, {_UPPER}, {_LOWER}))) AS targets",
    )
    with_rule_df = store(parsed_df).selectExpr(
        "*", f"{_longest_matching_rule_sql(rules)} AS rule"
    )

    with_host_df = with_rule_df.filter("host <> ''")
    verdict_ratios = (
        f"avg(int(rule.verdict <=> '{verdict}'))" for verdict in ("allow", "block")
    )
    rule_seeds = summarize(with_host_df, ["host"], *verdict_ratios).toDF(
        "host", "trust", "distrust"
    )
    all_seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select("host", "trust", "distrust"))
    )
    scores = compute_host_scores(
        with_host_df.selectExpr("host", "explode(targets) AS target"),
        all_seeds,
        damping,
        max_hops,
    )

    scored_df = with_rule_df.join(store(scores), "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    fallback_verdict_sql = (
        f"IF(distrust >= {min_distrust} AND distrust > trust, 'block', 'allow')"
    )
    return scored_df.selectExpr(
        f"id AS `{id_col}`",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, {fallback_verdict_sql}) AS verdict",
        "trust",
        "distrust",
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    max_hops: int = 20,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    ``links`` has the columns ``host`` and ``target``. Duplicate links and self-links are dropped.

    Both scores are personalised PageRank, scaled so that an isolated seed scores its own weight, which makes
    thresholds independent of graph size. Each hop splits ``damping`` times a host's incoming mass evenly among
    its neighbours. Iteration stops after ``max_hops`` or once no host receives more than ``tolerance``.

    The links are partitioned once and reused, so a hop shuffles only the masses, pre-aggregated per task.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    distinct_links = links.filter("host <> target").select("host", "target").distinct()
    bidirectional_sql = "stack(2, true, host, target, false, target, host) AS (is_trust, host, receiver)"
    edges, edge_count = materialize_with_metric(
        distinct_links.selectExpr(bidirectional_sql), "count(*)"
    )
    degrees = store(summarize(edges, _SOURCE_KEY, "count(*) AS degree"))

    def aggregate_mass(contributions: DataFrame) -> tuple[DataFrame, float]:
        totals = summarize(
            contributions.filter("mass > 0 AND host IS NOT NULL"),
            _SOURCE_KEY,
            "sum(mass) AS mass",
        )
        with freeing_shuffles(links.sparkSession):
            return materialize_with_metric(
                totals.join(degrees, _SOURCE_KEY, "left"), "coalesce(max(mass), 0)"
            )

    seed_mass_sql = (
        "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, mass)"
    )
    hop_df, max_mass = aggregate_mass(seeds.selectExpr("host", seed_mass_sql))
    hop_dfs = [hop_df]
    if edge_count:
        with held_by_key(
            build_adjacency_lists(edges, degrees), ADJACENCY_KEY
        ) as adjacency_df:
            while len(hop_dfs) <= max_hops and max_mass > tolerance:
                hop_df, max_mass = aggregate_mass(
                    propagate_mass(hop_df, adjacency_df, damping)
                )
                hop_dfs.append(hop_df)
    score_aggregates = (
        "sum(IF(is_trust, mass, 0)) AS trust",
        "sum(IF(is_trust, 0, mass)) AS distrust",
    )
    return summarize(union_all(hop_dfs), ["host"], *score_aggregates)


def build_adjacency_lists(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Hash each host's ``receivers`` into bounded lists, one per ``part``, so high-degree hosts don't skew a task."""
    # Both sides are materialized, so adaptive query execution can split the skewed partition of a high-degree host.
    salted_df = edges.join(degrees, _SOURCE_KEY).selectExpr(
        "*", f"pmod(xxhash64(receiver), {_NUM_PARTS_SQL}) AS part"
    )
    # Materialize first, or the aggregation would reuse the join's partitioning by host.
    return store(
        summarize(
            store(salted_df.drop("degree")),
            ADJACENCY_KEY,
            "collect_list(receiver) AS receivers",
        )
    )


def propagate_mass(
    hop_df: DataFrame, adjacency_df: DataFrame, damping: float
) -> DataFrame:
    """Propagate one hop, returning a row per link with the receiving ``host`` and its ``mass`` contribution."""
    contribution_exprs = (
        f"explode(sequence(0L, {_NUM_PARTS_SQL} - 1)) AS part",
        f"mass * {damping} / degree AS mass",
    )
    contributions = hop_df.filter("degree > 0").selectExpr(
        *_SOURCE_KEY, *contribution_exprs
    )
    return adjacency_df.join(contributions, ADJACENCY_KEY).selectExpr(
        "is_trust", "explode(receivers) AS host", "mass"
    )


def _longest_matching_rule_sql(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    cases = (
        f"WHEN endswith('.' || host, {quoted('.' + rule.host)}) AND startswith(path, {quoted(rule.path)})"
        f" THEN named_struct('name', {quoted(rule.host + rule.path)}, 'verdict', '{rule.verdict}')"
        for rule in sorted_rules
    )
    return (
        f"CASE {' '.join(cases)} END"
        if rules
        else "CAST(NULL AS struct<name: string, verdict: string>)"
    )

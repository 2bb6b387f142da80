"""Traverse forward-pointing linked lists, such as API pages, without collecting a whole list in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitmart.operators.frames import summarize, union_all
from visitmart.storage.scratch import materialize

BLOCK_WIDTH = 4_096
BLOCKS_PER_LEVEL = 1_024


def follow_chains(
    links: DataFrame,
    chain_cols: Sequence[str],
    max_start: int,
    width: int = BLOCK_WIDTH,
    fan_in: int = BLOCKS_PER_LEVEL,
) -> DataFrame:
    """Return the links reachable from position 0 of their chain.

    Each link has the ``chain_cols``, a ``start`` from 0 to ``max_start`` that is unique within its
    chain, a ``weight``, and a ``next`` position: greater than the start, null at the end of the chain,
    or negative for a dangling pointer. The result adds ``weight_before``, the cumulative weight of the
    preceding links, and ``reaches_end``, which is false for every link of a broken chain.

    Positions are split into fixed-width blocks, and each block is traversed from every possible
    entry point. Those traversals form the links of a much shorter chain, which is resolved
    recursively. Each level divides the chain length by ``fan_in``.
    """
    link_sql = f"struct({', '.join(name for name in links.columns if name not in chain_cols)}) AS link"
    block_links = links.selectExpr(
        *chain_cols,
        f"start DIV {width} AS block",
        link_sql,
        "IF(start = 0, 0L, NULL) AS entry",
    )
    if max_start < width:
        reachable_paths = _traverse_blocks(block_links, chain_cols).selectExpr(
            "*", "0L AS weight_before", "next IS NULL AS reaches_end"
        )
    else:
        cross_block_links = links.filter(f"next DIV {width} > start DIV {width}")
        entry_points = cross_block_links.selectExpr(
            *chain_cols, f"next DIV {width} AS block", "next AS entry"
        )
        paths = materialize(
            _traverse_blocks(union_all([block_links, entry_points]), chain_cols).filter(
                "size(path) > 0"
            )
        )
        contracted_links = paths.selectExpr(
            *chain_cols, "entry AS start", "next", "weight"
        )
        reachable_links = follow_chains(
            contracted_links, chain_cols, max_start, width * fan_in, fan_in
        )
        reachable_paths = paths.join(
            reachable_links.selectExpr(
                *chain_cols, "start AS entry", "weight_before", "reaches_end"
            ),
            [*chain_cols, "entry"],
        )
    exploded_df = reachable_paths.selectExpr("*", "inline(path)")
    return exploded_df.selectExpr(
        *chain_cols,
        "link.*",
        "weight_before + weight_ahead AS weight_before",
        "reaches_end",
    )


def _traverse_blocks(block_links: DataFrame, chain_cols: Sequence[str]) -> DataFrame:
    """Return one row per block and ``entry`` with the traversed ``path``, its ``weight`` and the ``next`` position."""
    blocks = summarize(
        block_links,
        [*chain_cols, "block"],
        "sort_array(collect_list(struct(link.start, link)) FILTER (WHERE link IS NOT NULL)).link AS links",
        "collect_set(entry) AS entries",
    )
    traversal_sql = """
        aggregate(
            links,
            struct(entry AS next, 0L AS weight,
                   transform(slice(links, 1, 0), link -> struct(link, 0L AS weight_ahead)) AS path),
            (walk, link) -> IF(
                link.start = walk.next,
                struct(link.next, walk.weight + link.weight AS weight,
                       array_append(walk.path, struct(link, walk.weight AS weight_ahead)) AS path),
                walk))
    """
    return blocks.selectExpr("*", "explode(entries) AS entry").selectExpr(
        *chain_cols, "entry", f"inline(array({traversal_sql}))"
    )

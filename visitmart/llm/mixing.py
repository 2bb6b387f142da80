"""Mix sources to target weights, using only DataFrame operations.

Each source gets a word budget. Its documents are ordered pseudorandomly by hash, repeated for as many
epochs as the budget requires, and truncated at the exact word where the budget runs out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.text import quoted
from visitmart.llm.expressions import NON_WHITESPACE, WHITESPACE
from visitmart.llm.rows import assign_doc_index, restore_input_columns, with_text
from visitmart.llm.runtime import store
from visitmart.operators.frames import summarize

# Each source's keys are split into 2 ** 12 equal ranges, so ten billion documents give 2.4 million narrow rows per range.
_RANGE_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mixture of data sources.

    ``weights`` has the columns ``source`` and ``weight``. The total budget, ``volume`` times the input word
    count, is split across sources by weight. Each source is capped at ``max_epochs`` times its own word
    count; the excess is redistributed by weight, and the output is smaller if every source hits its cap.

    Null is treated as a regular source. Sources without a positive weight are excluded, and duplicate
    weight entries are summed. Null or empty texts have no words and are never sampled. Duplicate rows
    count as separate documents, and sort key ties are broken by document order. The result depends on the
    ``seed`` but not on how the input is partitioned.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs must be at least 1"
            )

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, source, ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        alias_exprs = f"id AS `{self.id_col}`", f"source.name AS `{self.source_col}`"
        taken_expr = "full_epochs * size + in_last_epoch AS taken"
        return self._allot(self._keyed(docs)).selectExpr(
            *alias_exprs, "size", "source_size", "target", taken_expr
        )

    def apply(self, docs: DataFrame, epoch_col: str | None = "epoch") -> DataFrame:
        """Return one row per sampled document and epoch, numbered from 1. A source's last text may be truncated.

        Rows are joined only to per-source cutoffs, so texts aren't shuffled as long as the cutoffs can be broadcast.
        """
        keyed_docs = self._keyed(docs)
        cutoff_expr = "max(struct(key, doc, size, in_last_epoch)) FILTER (WHERE in_last_epoch > 0) AS cut"
        cutoffs = store(
            summarize(
                self._allot(keyed_docs),
                ["source"],
                "max(full_epochs) AS full_epochs",
                cutoff_expr,
            )
        )
        num_epochs_expr = "int(full_epochs) + IF(key < cut.key OR key = cut.key AND doc <= cut.doc, 1, 0)"
        sampled_docs = (
            keyed_docs.filter(f"text RLIKE {quoted(NON_WHITESPACE)}")
            .join(cutoffs, "source")
            .filter(f"{num_epochs_expr} > 0")
        )
        doc_epochs = sampled_docs.selectExpr(
            "*", f"explode(sequence(1, {num_epochs_expr})) AS epoch"
        )

        word_end_pattern = quoted(f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
        suffix_expr = f"element_at(split(text, {word_end_pattern}, int(cut.in_last_epoch) + 1), -1)"
        is_truncated = (
            "doc = cut.doc AND epoch > full_epochs AND cut.in_last_epoch < cut.size"
        )
        text_expr = f"IF({is_truncated}, left(text, length(text) - length({suffix_expr})), text)"
        return restore_input_columns(
            with_text(doc_epochs, self.text_col),
            {self.text_col: text_expr, epoch_col: "epoch"},
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        # Wrap the source in a struct to make the join key null-safe.
        source = F.struct(F.col(self.source_col).alias("name"))
        indexed_docs = assign_doc_index(
            docs,
            self.id_col,
            id=F.col(self.id_col),
            text=F.col(self.text_col),
            source=source,
        )
        return indexed_docs.selectExpr("*", f"xxhash64({self.seed}, doc) AS key")

    def _allot(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute per document its source's ``full_epochs`` and its word count in the partial epoch (``in_last_epoch``)."""
        size_expr = f"bigint(coalesce(regexp_count(text, {quoted(NON_WHITESPACE + '+')}), 0)) AS size"
        doc_sizes = store(
            keyed_docs.selectExpr("doc", "id", "source", "key", size_expr)
        )
        bucketed = doc_sizes.selectExpr(
            "*", f"shiftright(key, {64 - _RANGE_BITS}) AS key_range"
        )
        budget_expr = "bigint(round(target))"
        epoch_size_expr = "greatest(source_size, 1)"
        return prefix_sums(
            bucketed, self._targets(doc_sizes), "source", order="key, doc"
        ).selectExpr(
            "*",
            f"{budget_expr} div {epoch_size_expr} AS full_epochs",
            f"greatest(0, least(size, {budget_expr} % {epoch_size_expr} - size_before)) AS in_last_epoch",
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute source budgets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
        valid_weights = self.weights.filter("weight > 0 AND NOT isnan(weight)")
        weights = summarize(
            valid_weights,
            ["struct(source AS name) AS source"],
            "sum(double(weight)) AS weight",
        )
        source_sizes = summarize(doc_sizes, ["source"], "sum(size) AS source_size")
        sources = store(
            source_sizes.join(weights, "source", "left").fillna(0.0, "weight")
        )
        cap_expr = f"double(source_size * {self.max_epochs})"
        words_per_weight = 0.0
        while True:
            is_capped = f"weight > 0 AND weight * {words_per_weight!r}D >= {cap_expr}"
            remaining_budget_expr = f"sum(source_size) * {float(self.volume)!r}D - sum(IF({is_capped}, {cap_expr}, 0))"
            next_words_per_weight = sources.selectExpr(
                f"try_divide({remaining_budget_expr}, sum(IF({is_capped}, 0, weight)))"
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return sources.selectExpr(
                    "source",
                    "source_size",
                    f"least({cap_expr}, weight * {words_per_weight!r}D) AS target",
                )
            words_per_weight = next_words_per_weight


def prefix_sums(
    df: DataFrame, group_attributes: DataFrame | None, group_col: str, order: str
) -> DataFrame:
    """Add ``size_before``, the exclusive prefix sum of ``size`` per group, and join ``group_attributes`` if given.

    ``key_range`` must be non-decreasing in the sort order. Only a group's per-range totals are processed in
    a single task; its rows are sorted and summed within each range.
    """
    range_totals = summarize(df, [group_col, "key_range"], "sum(size) AS size")
    offset_expr = f"sum(size) OVER (PARTITION BY {group_col} ORDER BY key_range) - size AS earlier_ranges"
    offsets = range_totals.selectExpr(group_col, "key_range", offset_expr)
    local_sum_expr = f"sum(size) OVER (PARTITION BY {group_col}, key_range ORDER BY {order} ROWS UNBOUNDED PRECEDING) - size"
    joined = df.join(
        (
            offsets
            if group_attributes is None
            else offsets.join(group_attributes, group_col)
        ),
        [group_col, "key_range"],
    )
    return joined.selectExpr(
        "*", f"earlier_ranges + {local_sum_expr} AS size_before"
    ).drop("earlier_ranges")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources in code point order, nulls last."""
    sources = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .repartitionByRange(F.asc_nulls_last("source"))
    )
    bucketed = store(
        sources.selectExpr(
            "source", "spark_partition_id() AS key_range", "1 AS size", "0 AS corpus"
        )
    )
    weights_expr = f"array({', '.join(f'{float(weight)!r}D' for weight in pattern)})"
    indexed_sources = prefix_sums(bucketed, None, "corpus", order="source NULLS LAST")
    return indexed_sources.selectExpr(
        "source", f"{weights_expr}[size_before % {len(pattern)}] AS weight"
    )

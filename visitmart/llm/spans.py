"""Helpers for document spans: zero-based, half-open intervals ``[start, stop)``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.operators.frames import summarize


def merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into sorted ``spans`` per ``doc``, with their total length as ``n_covered``."""
    window_spec = "PARTITION BY doc ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    boundaries_df = intervals.selectExpr(
        "doc", "start", "stop", f"IF({prev_max_stop} >= start, NULL, start) AS opening"
    )
    labelled_df = boundaries_df.selectExpr(
        "doc",
        f"max(opening) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS start",
        "stop",
    )
    spans = summarize(labelled_df, ["doc", "start"], "max(stop) AS stop")
    collect_spans_sql = "sort_array(collect_list(struct(start, stop))) AS spans"
    return summarize(
        spans, ["doc"], collect_spans_sql, "sum(stop - start) AS n_covered"
    )


def span_gaps_sql(length: str) -> str:
    """Build SQL for the gaps before, between and after a document's ``spans``. Gaps may be empty."""
    gap_lambda = "(start, stop) -> named_struct('start', start, 'stop', stop)"
    return f"zip_with(array_prepend(spans.stop, 0), array_append(spans.start, {length}), {gap_lambda})"

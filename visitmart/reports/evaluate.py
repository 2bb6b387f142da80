"""Evaluate measures, grouped and filtered by attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.operators.frames import summarize, sums, union_all, with_subtotals
from visitmart.operators.sizing import fits_broadcast
from visitmart.operators.skew import lookup_join
from visitmart.reports.attributes import (
    DIMENSION_ATTRIBUTES,
    Filters,
    get_dimension_attributes,
    get_fact_attributes,
    build_filter_condition,
)
from visitmart.reports.measures import MEASURES, Total
from visitmart.session import run_concurrently
from visitmart.warehouse.star import RELATIONSHIPS, Star

# Maximum number of ids pushed down to the scan as an IN list. Larger sets use a semi join.
_MAX_IN_LIST_SIZE = 1_000


def evaluate_measures(
    models: Star,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Filters | None = None,
    subtotals: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row of measures per observed combination of ``group_by`` values, including nulls.

    Measures from both fact tables can be combined without fan-out. Every fact in use must have the
    ``group_by`` attributes. A filter applies only to the facts that have its attribute, so a payer
    filter does not affect referrals. ``subtotals`` maps level names to their grouping attributes
    and also adds a grand total.
    """
    filters = filters or {}
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(
            f"{list(measures)} is not a choice from the measures {', '.join(MEASURES)}"
        )
    totals = list(
        dict.fromkeys(total for name in measures for total in MEASURES[name].totals)
    )
    facts = list(dict.fromkeys(total.fact for total in totals))
    attribute_sets = [_attribute_names(fact) for fact in facts]
    if invalid_attributes := (set(group_by) - set.intersection(*attribute_sets)) | (
        set(filters) - set.union(*attribute_sets)
    ):
        raise ValueError(
            f"not attributes of {' and '.join(facts)}: {', '.join(sorted(invalid_attributes))}"
        )

    contributions_df = union_all(
        _compute_fact_contributions(
            models,
            fact,
            [total for total in totals if total.fact == fact],
            group_by,
            filters,
        )
        for fact in facts
    )
    aggregated_df = summarize(contributions_df, group_by, *_sum_exprs(totals))
    if subtotals:
        aggregated_df = with_subtotals(aggregated_df, subtotals, *_sum_exprs(totals))
    measure_exprs = (f"{MEASURES[name].formula} AS {name}" for name in measures)
    return aggregated_df.selectExpr(
        *(["level"] if subtotals else []), *group_by, *measure_exprs
    )


def _attribute_names(fact: str) -> set[str]:
    dimension_attributes = (
        DIMENSION_ATTRIBUTES.get(dimension, ())
        for dimension, _ in RELATIONSHIPS[fact].values()
    )
    return set(get_fact_attributes(fact)).union(*dimension_attributes)


def _sum_exprs(totals: Sequence[Total]) -> list[str]:
    return sums(total.name for total in totals)


def _push_down_dimension_filters(
    models: Star, fact: str, model: str, filters: Filters
) -> DataFrame:
    """Return a fact's model with dimension filters pushed down, so rows are dropped before any shuffle.

    A stored fact is filtered by its dimension keys. A fact that has not been built yet is filtered by
    the ids in its landed table.
    """
    is_stored = models.is_given(fact)
    landed_table = fact.removeprefix("fct_")
    keys_by_column = {}
    for dimension, key in RELATIONSHIPS[fact].values():
        if attributes := [
            name for name in filters if name in DIMENSION_ATTRIBUTES.get(dimension, ())
        ]:
            id_col = key.replace("_key", "_id")
            matching_df = get_dimension_attributes(
                models, dimension, key, dict.fromkeys([*attributes, id_col])
            )
            for name in attributes:
                matching_df = matching_df.filter(
                    build_filter_condition(name, filters[name])
                )
            column = key if is_stored else id_col
            keys_by_column[column] = matching_df.select(column)

    df = models[model] if is_stored else models.landed[landed_table]
    collected_keys = run_concurrently(
        df.sparkSession,
        lambda keys_df: keys_df.take(_MAX_IN_LIST_SIZE + 1),
        keys_by_column.values(),
    )
    for (column, matching_df), key_rows in zip(keys_by_column.items(), collected_keys):
        if len(key_rows) <= _MAX_IN_LIST_SIZE:
            df = df.filter(F.col(column).isin([value for (value,) in key_rows]))
        else:
            df = lookup_join(df, matching_df, column, "semi")
    return (
        df
        if is_stored
        else (models.with_landed(**{landed_table: df}) if keys_by_column else models)[
            model
        ]
    )


def _compute_fact_contributions(
    models: Star,
    fact: str,
    totals: Sequence[Total],
    group_by: Sequence[str],
    filters: Filters,
) -> DataFrame:
    """Return one fact's filtered contributions to the totals, along with the grouping attributes."""
    required_attributes = list(dict.fromkeys([*group_by, *filters]))
    needs_claims = "claim_status" in required_attributes or any(
        total.needs_claims for total in totals
    )
    df = _push_down_dimension_filters(
        models,
        fact,
        "visits" if fact == "fct_encounters" and not needs_claims else fact,
        filters,
    )

    lookups = {}
    for column, (dimension, key) in RELATIONSHIPS[fact].items():
        if attributes := [
            name
            for name in required_attributes
            if name in DIMENSION_ATTRIBUTES.get(dimension, ())
        ]:
            lookups[column] = get_dimension_attributes(
                models, dimension, key, attributes
            )
    # Prefer existing columns: on a fact partitioned by month, filtering on that column enables partition pruning.
    attribute_exprs = {
        name: name if name in df.columns else expr
        for name, expr in get_fact_attributes(fact).items()
        if name in required_attributes or name in lookups
    }
    df = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in attribute_exprs.items()),
        *(f"{total.per_row} AS {total.name}" for total in totals),
    )
    if not all(map(fits_broadcast, lookups.values())):
        # Pre-aggregate by key to reduce join skew from hot patient or provider keys.
        df = summarize(df, list(attribute_exprs), *_sum_exprs(totals))
    for key, lookup_df in lookups.items():
        df = df.join(lookup_df, key, "left")
    for name, filter_value in filters.items():
        if name in df.columns:
            df = df.filter(build_filter_condition(name, filter_value))
    return df.selectExpr(*group_by, *(total.name for total in totals))

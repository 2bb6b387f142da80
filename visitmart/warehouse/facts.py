"""The encounter and referral fact tables.

Each row is joined to the patient version in effect on its date. Rows with no matching patient version,
provider, clinic or payer are dropped, and duplicate dimension rows produce duplicate fact rows.

Spark broadcasts dimensions that are small enough and otherwise splits skewed partitions.
It can't do this for the joins to patient versions and claim totals, so those two use
``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from visitmart.functions.dates import to_date_sql, minute_diff
from visitmart.functions.keys import surrogate_key
from visitmart.functions.text import quoted_list
from visitmart.operators.frames import summarize, sums
from visitmart.operators.sizing import fits_broadcast
from visitmart.operators.skew import HotKeySampler, RangeSalt, lookup_join
from visitmart.operators.temporal import point_in_time_join
from visitmart.warehouse.dimensions import PATIENT_KEY

if TYPE_CHECKING:
    from visitmart.warehouse.star import Star

FACT_DATES = {
    "fct_encounters": "encounter_date_key",
    "fct_referrals": "referral_date_key",
}

# Repartitions fact rows across write tasks. It may partition by the date column in ``FACT_DATES``.
Layout = Callable[[DataFrame], DataFrame]

_DIMENSIONS = {
    "provider": "dim_provider",
    "clinic": "dim_clinic_location",
    "payer": "dim_payer",
}

# Above this many statuses, an array lookup would cost more than a string comparison.
_MAX_RANKED_STATUSES = 64

_ENCOUNTER_DATE = f"{to_date_sql('start_ts')} AS encounter_date_key"

_VISIT_COLUMNS = (
    f"{surrogate_key('encounter_id')} AS encounter_key",
    "encounter_id",
    "patient_key",
    "provider_key",
    "clinic_key",
    "payer_key",
    "encounter_date_key",
    "start_ts",
    "end_ts",
    "session_type",
    "encounter_status",
    "scheduled_duration_minutes",
    f"IF(encounter_status = 'completed', greatest({minute_diff('start_ts', 'end_ts')}, 0), 0)"
    " AS actual_duration_minutes",
)

# Without claim amounts, the billed and outstanding amounts default to the base encounter cost.
_CLAIM_COLUMNS = (
    "coalesce(billed_amount_cents, base_encounter_cost_cents, 0) AS billed_amount_cents",
    "coalesce(allowed_amount_cents, 0) AS allowed_amount_cents",
    "coalesce(reimbursement_amount_cents, 0) AS reimbursement_amount_cents",
    "greatest(coalesce(allowed_amount_cents, base_encounter_cost_cents, 0)"
    " - coalesce(reimbursement_amount_cents, 0), 0) AS outstanding_amount_cents",
    "coalesce(claim_status, 'not_submitted') AS claim_status",
    "coalesce(source_claim_count, 0) AS source_claim_count",
)


def roll_up_claims(claims: DataFrame, statuses: Sequence[str] = ()) -> DataFrame:
    """Aggregate staged claims, batch or streaming, to one row per encounter ID.

    String columns use ``max``, so an encounter is 'denied' only if none of its claims is 'paid',
    'partial' or 'pending'. A string ``max`` forces a sort-based aggregation. If provided, ``statuses``
    must list every status in the data. Their ranks are then compared instead, and Spark only sorts
    if ``patient_id`` or ``payer_id`` is selected.
    """
    status_array = f"array({quoted_list(sorted(statuses))})"
    max_status_by_rank = f"get({status_array}, int(max(array_position({status_array}, claim_status))) - 1)"
    amount_columns = (
        "billed_amount_cents",
        "allowed_amount_cents",
        "reimbursement_amount_cents",
    )
    return summarize(
        claims,
        ["encounter_id"],
        "max(patient_id) AS patient_id",
        "max(payer_id) AS payer_id",
        *sums(amount_columns),
        f"{max_status_by_rank if statuses else 'max(claim_status)'} AS claim_status",
        "count(*) AS source_claim_count",
    )


def int_claims_by_encounter(models: Star) -> DataFrame:
    """Aggregate claims to encounter grain to prevent join fan-out."""
    return roll_up_claims(models["stg_claims"])


def visits(models: Star) -> DataFrame:
    """Build the encounter fact table without claim columns, for jobs that don't need to read claims."""
    return _join_encounter_dimensions(models["stg_encounters"], models).selectExpr(
        *_VISIT_COLUMNS
    )


def fct_encounters(models: Star, layout: Layout | None = None) -> DataFrame:
    """Build the encounter fact table with dimension keys, care minutes and claim amounts."""
    status_rows = (
        models["stg_claims"]
        .select("claim_status")
        .dropna()
        .distinct()
        .take(_MAX_RANKED_STATUSES + 1)
    )
    statuses = (
        [status for (status,) in status_rows]
        if len(status_rows) <= _MAX_RANKED_STATUSES
        else []
    )
    claims = roll_up_claims(models["stg_claims"], statuses).drop(
        "patient_id", "payer_id"
    )
    sampler = models.sample("stg_encounters")
    # Join claims first so this shuffle carries short IDs instead of four hashed surrogate keys.
    with_claims = lookup_join(
        sampler.rows,
        claims,
        "encounter_id",
        "left",
        scatter=RangeSalt.by("start_ts"),
        source=sampler,
    )
    joined = _join_encounter_dimensions(with_claims, models)
    if layout:
        joined = _apply_layout(joined, layout, *_DIMENSIONS).selectExpr(
            "* EXCEPT (encounter_date_key)", _ENCOUNTER_DATE
        )
    return joined.selectExpr(*_VISIT_COLUMNS, *_CLAIM_COLUMNS)


def fct_referrals(models: Star, layout: Layout | None = None) -> DataFrame:
    """Build the referral fact table with dimension keys. Funnel flags are derived from timestamps, not status."""
    sampler = models.sample("stg_referrals")
    joined = _with_dimension_keys(
        sampler.rows, sampler, "referral_date", models, "clinic"
    )
    joined = joined.withColumnRenamed("referral_date", "referral_date_key")
    if layout:
        joined = _apply_layout(joined, layout, "clinic")
    return joined.selectExpr(
        f"{surrogate_key('referral_id')} AS referral_key",
        "referral_id",
        "patient_key",
        "clinic_key",
        "referral_date_key",
        "source_channel",
        "referral_status",
        "intake_scheduled_at",
        "converted_at",
        "int(intake_scheduled_at IS NOT NULL) AS intake_scheduled_flag",
        "int(converted_at IS NOT NULL) AS converted_flag",
    )


def _apply_layout(df: DataFrame, layout: Layout, *dimensions: str) -> DataFrame:
    """Apply the write layout, dropping surrogate keys before the shuffle and recomputing them afterwards.

    The hashed keys would double the size of each shuffled row. Sorting by ID improves compression
    of both shuffle data and output files, regardless of ID cardinality.
    """
    without_keys = df.drop("patient_key", *(f"{name}_key" for name in dimensions))
    partitioned = layout(
        without_keys.sortWithinPartitions(f"{dimensions[0]}_id", "patient_id")
    )
    return partitioned.selectExpr(
        "*",
        PATIENT_KEY,
        *(f"{surrogate_key(f'{name}_id')} AS {name}_key" for name in dimensions),
    )


def _join_encounter_dimensions(encounters: DataFrame, models: Star) -> DataFrame:
    with_date = encounters.selectExpr("*", _ENCOUNTER_DATE)
    return _with_dimension_keys(
        with_date,
        models.sample("stg_encounters"),
        "encounter_date_key",
        models,
        *_DIMENSIONS,
    )


def _with_dimension_keys(
    events: DataFrame,
    sampler: HotKeySampler,
    date_column: str,
    models: Star,
    *dimensions: str,
) -> DataFrame:
    joined = _with_patient_key(events, sampler, date_column, models)
    for name in dimensions:
        joined = joined.join(
            models[_DIMENSIONS[name]].selectExpr(f"{name}_id", f"{name}_key"),
            f"{name}_id",
        )
    return joined


def _with_patient_key(
    events: DataFrame, sampler: HotKeySampler, date_column: str, models: Star
) -> DataFrame:
    version_columns = ("patient_id", "effective_from", "effective_to")
    if not models.is_given("dim_patient"):
        # Until it is materialized, the dimension is a join of unknown size, so check the size of its two inputs.
        history = models["stg_patient_profile_history"].selectExpr(
            *version_columns, PATIENT_KEY
        )
        patients = models.landed["patients"].selectExpr("patient_id")
        if fits_broadcast(history, unpacked=True) and fits_broadcast(
            patients, unpacked=True
        ):
            return point_in_time_join(
                events, history, "patient_id", date_column, source=sampler
            ).join(patients, "patient_id")
        if fits_broadcast(history):
            # Each task would hold both inputs at many times their size, so use one lookup without surrogate keys.
            version_counts = _count_profile_versions(models).select(
                *version_columns, "copies"
            )
            joined = point_in_time_join(
                events,
                version_counts,
                "patient_id",
                date_column,
                source=sampler,
                sized_as=history,
            )
            return joined.selectExpr(
                "*", PATIENT_KEY, "explode(array_repeat(0, copies)) AS n"
            ).drop("copies", "n")
    versions = models["dim_patient"].selectExpr(*version_columns, "patient_key")
    source_names = (
        ["dim_patient"]
        if models.is_given("dim_patient")
        else ["stg_patient_profile_history", "stg_patients"]
    )
    version_samplers = [models.sample(name) for name in source_names]
    return point_in_time_join(
        events,
        versions,
        "patient_id",
        date_column,
        source=sampler,
        version_sources=version_samplers,
    )


def _count_profile_versions(models: Star) -> DataFrame:
    """Return each profile version of a known patient once, with its row count in the dimension as ``copies``."""
    history = models.sample("stg_patient_profile_history")
    patient_counts = summarize(
        models["stg_patients"], ["patient_id"], "int(count(*)) AS copies"
    )
    return lookup_join(history.rows, patient_counts, "patient_id", source=history)

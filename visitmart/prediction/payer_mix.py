"""Project patients per payer with a Markov chain estimated from payer transitions in the profile history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from visitmart.functions.dates import day_literal
from visitmart.operators.frames import summarize, union_all
from visitmart.operators.skew import lookup_join
from visitmart.operators.temporal import INFINITY_DATE
from visitmart.storage.scratch import materialize

OBSERVED_MONTHS = 12
PROJECTED_MONTHS = 24


def project_payer_mix(
    profile_history: DataFrame, start_date: date, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project monthly patient counts per payer from ``start_date``, using the past year's transition rates.

    A payer with no observed outgoing transitions is an absorbing state, so the total stays constant.
    Each join squares the transition matrix and doubles the months computed, so 24 months take five joins.
    """
    state_df = materialize(
        _build_initial_state(
            materialize(_compute_payer_transitions(profile_history, start_date))
        )
    )
    computed_months = 1
    while computed_months <= months:
        matrix_df = state_df.filter("origin IS NOT NULL").selectExpr(
            "origin AS payer_id", "payer_id AS next_payer_id", "amount AS share"
        )
        grain = (
            "origin",
            f"months_ahead + {computed_months} AS months_ahead",
            "next_payer_id AS payer_id",
        )
        next_state_df = summarize(
            lookup_join(state_df, matrix_df, "payer_id"),
            grain,
            "sum(amount * share) AS amount",
        )
        state_df = materialize(
            union_all([state_df.filter("origin IS NULL"), next_state_df])
        )
        computed_months = 2 * computed_months
    projection_df = state_df.filter(f"months_ahead <= {months}")
    return projection_df.selectExpr(
        "months_ahead", "payer_id", "amount AS expected_patients"
    )


def _compute_payer_transitions(
    profile_history: DataFrame, start_date: date
) -> DataFrame:
    """Count monthly transitions (``moves``) and starting ``patients`` per ``payer_id`` and ``next_payer_id``."""
    snapshot_dates = [
        f"add_months({day_literal(start_date)}, {month - OBSERVED_MONTHS})"
        for month in range(OBSERVED_MONTHS + 1)
    ]
    coverage_df = profile_history.filter(
        "patient_id IS NOT NULL AND payer_id IS NOT NULL"
    ).selectExpr(
        "patient_id",
        "struct(effective_from, payer_id) AS version",
        f"coalesce(effective_to, {INFINITY_DATE}) AS effective_to",
    )
    payer_as_of = "(max(version) FILTER (WHERE version.effective_from <= {0} AND {0} < effective_to)).payer_id"
    timelines_df = summarize(
        coverage_df,
        ["patient_id"],
        f"array({', '.join(map(payer_as_of.format, snapshot_dates))}) AS payers",
    )
    patient_months_df = timelines_df.selectExpr(
        "payers", "posexplode(payers) AS (month, payer_id)"
    ).filter("payer_id IS NOT NULL")
    return summarize(
        patient_months_df.selectExpr(
            "payer_id", "get(payers, month + 1) AS next_payer_id", "month"
        ),
        ["payer_id", "next_payer_id"],
        "count(next_payer_id) AS moves",
        f"count_if(month = {OBSERVED_MONTHS}) AS patients",
    )


def _build_initial_state(transitions_df: DataFrame) -> DataFrame:
    """Combine the initial state vector and the monthly transition matrix in one DataFrame.

    Where ``origin`` is null, ``amount`` is the payer's starting patient count. Otherwise it is the
    transition probability from ``origin`` to ``payer_id``.
    """
    payer_totals_df = summarize(
        transitions_df,
        ["payer_id"],
        "sum(moves) AS moves_out",
        "double(sum(patients)) AS amount",
    )
    probabilities_df = lookup_join(
        transitions_df.filter("moves > 0"), payer_totals_df, "payer_id"
    ).selectExpr(
        "payer_id AS origin", "next_payer_id AS payer_id", "moves / moves_out AS amount"
    )
    # A zero-probability self-loop keeps a payer in the result after its last patient has left.
    self_loops_df = payer_totals_df.selectExpr(
        "payer_id AS origin", "payer_id", "double(moves_out = 0) AS amount"
    )
    return union_all(
        [
            probabilities_df,
            self_loops_df,
            payer_totals_df.selectExpr("0 AS months_ahead", "payer_id", "amount"),
        ]
    )

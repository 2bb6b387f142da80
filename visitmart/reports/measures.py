"""Definitions of the 17 report measures.

Each measure is a formula over additive totals, so it is correct at any grain: a rate is a ratio of
totals, never an average of rates. Values are not rounded. On empty input, counts are 0 and all other
measures are null.
"""

from __future__ import annotations

from typing import NamedTuple

from visitmart.functions.money import cents_to_decimal
from visitmart.functions.rates import minutes_to_hours, ratio


class Total(NamedTuple):
    """The sum of the ``per_row`` SQL expression over a fact table."""

    name: str
    fact: str
    per_row: str
    needs_claims: bool = False


class Measure(NamedTuple):
    """A SQL formula that references its totals by name."""

    formula: str
    totals: tuple[Total, ...]


def _visit_total(name: str, row_expr: str) -> Total:
    return Total(f"sum_{name}", "fct_encounters", row_expr)


def _claim_total(name: str, row_expr: str) -> Total:
    return Total(f"sum_{name}", "fct_encounters", row_expr, needs_claims=True)


def _referral_total(name: str, row_expr: str) -> Total:
    return Total(f"sum_{name}", "fct_referrals", row_expr)


def _count_measure(total: Total) -> Measure:
    return Measure(f"coalesce({total.name}, 0)", (total,))


def _amount_measure(total: Total) -> Measure:
    return Measure(cents_to_decimal(total.name), (total,))


def _rate_measure(numerator: Total, denominator: Total) -> Measure:
    return Measure(ratio(numerator.name, denominator.name), (numerator, denominator))


_ENCOUNTERS = _visit_total("encounters", "1")
_COMPLETED = _visit_total("completed", "int(encounter_status <=> 'completed')")
_NO_SHOWS = _visit_total("no_shows", "int(encounter_status <=> 'no_show')")
_CARE_MINUTES = _visit_total("care_minutes", "actual_duration_minutes")
_BILLED = _claim_total("billed", "billed_amount_cents")
_ALLOWED = _claim_total("allowed", "allowed_amount_cents")
_REIMBURSED = _claim_total("reimbursed", "reimbursement_amount_cents")
_OUTSTANDING = _claim_total("outstanding", "outstanding_amount_cents")
# These two totals count encounters by their rolled-up claim status, not individual claims.
_DENIED = _claim_total("denied", "int(claim_status = 'denied')")
_SUBMITTED = _claim_total("submitted", "int(claim_status <> 'not_submitted')")
_REFERRALS = _referral_total("referrals", "1")
_INTAKES = _referral_total("intakes", "intake_scheduled_flag")
_CONVERSIONS = _referral_total("conversions", "converted_flag")

ENCOUNTER_MEASURES = {
    "total_encounters": _count_measure(_ENCOUNTERS),
    "completed_encounters": _count_measure(_COMPLETED),
    "no_show_encounters": _count_measure(_NO_SHOWS),
    "no_show_rate": _rate_measure(_NO_SHOWS, _ENCOUNTERS),
    "completed_care_hours": Measure(
        minutes_to_hours(_CARE_MINUTES.name), (_CARE_MINUTES,)
    ),
    "billed_amount": _amount_measure(_BILLED),
    "allowed_amount": _amount_measure(_ALLOWED),
    "reimbursement_amount": _amount_measure(_REIMBURSED),
    "outstanding_amount": _amount_measure(_OUTSTANDING),
    "reimbursement_rate": _rate_measure(_REIMBURSED, _ALLOWED),
    "denied_claims": _count_measure(_DENIED),
    "submitted_claims": _count_measure(_SUBMITTED),
    "denial_rate": _rate_measure(_DENIED, _SUBMITTED),
}
REFERRAL_MEASURES = {
    "referrals": _count_measure(_REFERRALS),
    "intake_scheduled": _count_measure(_INTAKES),
    "converted_referrals": _count_measure(_CONVERSIONS),
    "referral_conversion_rate": _rate_measure(_CONVERSIONS, _REFERRALS),
}
MEASURES = ENCOUNTER_MEASURES | REFERRAL_MEASURES

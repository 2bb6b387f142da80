"""Attributes for grouping and filtering measures."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.dates import calendar_attributes, week_start
from visitmart.operators.frames import Tables, summarize
from visitmart.warehouse.facts import FACT_DATES

# Maps attribute names to source columns for each dimension. An unprefixed "state" is the clinic's state.
DIMENSION_ATTRIBUTES = {
    "dim_patient": {
        "patient_id": "patient_id",
        "birth_date": "birth_date",
        "sex": "sex",
        "patient_city": "city",
        "patient_state": "state",
        "preferred_language": "preferred_language",
        "profile_payer_id": "payer_id",
    },
    "dim_provider": {
        "provider_id": "provider_id",
        "home_clinic_id": "clinic_id",
        "specialty": "specialty",
        "employment_type": "employment_type",
        "weekly_capacity_hours": "weekly_capacity_hours",
        "active_flag": "active_flag",
    },
    "dim_clinic_location": {
        name: name for name in ("clinic_id", "clinic_name", "city", "state", "timezone")
    },
    "dim_payer": {name: name for name in ("payer_id", "payer_name", "payer_type")},
}

_FACT_COLUMNS = {
    "fct_encounters": (
        "patient_key",
        "provider_key",
        "clinic_key",
        "payer_key",
        "session_type",
        "encounter_status",
        "claim_status",
    ),
    "fct_referrals": ("patient_key", "clinic_key", "source_channel", "referral_status"),
}


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``first`` to ``last``."""

    first: Any
    last: Any


# Maps each attribute to a single value, a collection of values or a range. None matches null.
Filters = Mapping[str, Any]


def get_fact_attributes(fact: str) -> dict[str, str]:
    """Return SQL expressions for the attributes available on the fact table without a join.

    Calendar attributes are derived from the fact's own date column. The date dimension covers only
    the encounter date range, so joining to it would drop referrals outside that range.
    """
    date_col = FACT_DATES[fact]
    return {
        **{name: name for name in _FACT_COLUMNS[fact]},
        **calendar_attributes(date_col),
        "date_key": date_col,
        "week_start": week_start(date_col),
    }


def get_dimension_attributes(
    models: Tables, dimension: str, key: str, attributes: Iterable[str]
) -> DataFrame:
    """Return one row per key, taking each attribute's maximum so duplicate keys cannot cause join fan-out."""
    columns = DIMENSION_ATTRIBUTES[dimension]
    return summarize(
        models[dimension],
        [key],
        *(f"max({columns[name]}) AS {name}" for name in attributes),
    )


def build_filter_condition(attribute: str, filter_value: Any) -> Column:
    """Build the condition for one ``Filters`` entry. Values are passed as literals, never as SQL text."""
    if isinstance(filter_value, Between):
        return F.col(attribute).between(filter_value.first, filter_value.last)
    values = (
        list(filter_value)
        if isinstance(filter_value, Collection) and not isinstance(filter_value, str)
        else [filter_value]
    )
    in_condition = F.col(attribute).isin(
        [value for value in values if value is not None]
    )
    return in_condition | F.isnull(attribute) if None in values else in_condition

"""Forecast weekly visits per clinic for staffing, using a recent baseline level adjusted for holiday weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from visitmart.functions.dates import day_literal, to_date_sql
from visitmart.functions.rates import ratio
from visitmart.operators.frames import summarize
from visitmart.storage.scratch import materialize

HORIZON_WEEKS = 8

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 16
_HALF_LIFE_WEEKS = 6
_NEIGHBOUR_WEEKS = 4
# A seasonal factor applies only if the prior-year week's deviation from the rolling median exceeds both thresholds.
_MIN_SEASONAL_CHANGE = 0.15
_MIN_Z_SCORE = 4


def forecast_visits(
    encounters: DataFrame,
    clinics: DataFrame,
    first_monday: date,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast completed visits per clinic and week from the history before ``first_monday``.

    Later visits do not affect the forecast and are returned as ``actual_visits`` for comparison.
    """
    if (
        first_monday.weekday() != 0
        or not 1 <= horizon <= _WEEKS_PER_YEAR - _NEIGHBOUR_WEEKS
    ):
        raise ValueError(
            f"a forecast starts on a Monday and covers 1 to {_WEEKS_PER_YEAR - _NEIGHBOUR_WEEKS} weeks"
        )
    week_expr = f"int(floor(datediff({to_date_sql('start_ts')}, {day_literal(first_monday)}) / 7)) AS week"
    counts_df = summarize(
        encounters.filter("encounter_status = 'completed'"),
        ["clinic_id", week_expr],
        "count(*) AS visits",
    )
    weekly_df = materialize(counts_df.join(clinics, "clinic_id", "semi"))
    history_df = weekly_df.filter("week < 0")
    seasonality_df = _estimate_seasonal_factors(history_df)

    horizon_df = _estimate_levels(history_df, seasonality_df).selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS week"
    )
    return (
        horizon_df.join(seasonality_df, "week", "left")
        .join(weekly_df, ["clinic_id", "week"], "left")
        .selectExpr(
            "clinic_id",
            f"date_add({day_literal(first_monday)}, 7 * week) AS week_start",
            "coalesce(visits, 0) AS actual_visits",
            "level * coalesce(factor, 1) AS forecast_visits",
        )
    )


def _estimate_levels(history_df: DataFrame, seasonality_df: DataFrame) -> DataFrame:
    """Compute each clinic's exponentially weighted mean of seasonally adjusted visits over recent weeks.

    Weeks without visits count as 0, except those before the clinic's first visit.
    """
    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weighted_visits = f"IF(week >= -{_LEVEL_WEEKS}, visits / coalesce(factor, 1) * pow({decay}D, -week - 1), 0)"
    total_weight = (
        f"(1 - pow({decay}D, least(-min(week), {_LEVEL_WEEKS}))) / (1 - {decay}D)"
    )
    return summarize(
        history_df.join(seasonality_df, "week", "left"),
        ["clinic_id"],
        f"sum({weighted_visits}) / ({total_weight}) AS level",
    )


def _estimate_seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Estimate seasonal factors for weeks whose total visits across clinics were an outlier a year earlier."""
    weekly_totals_df = summarize(history_df, ["week"], "sum(visits) AS visits")
    window_centres_expr = f"explode(sequence(week - {_NEIGHBOUR_WEEKS}, week + {_NEIGHBOUR_WEEKS})) AS centre"
    rolling_stats_df = summarize(
        weekly_totals_df.selectExpr("*", window_centres_expr),
        ["centre"],
        "max(visits) FILTER (WHERE week = centre) AS visits",
        "median(visits) AS usual",
        "count(*) AS seen",
    )
    threshold = (
        f"greatest({_MIN_SEASONAL_CHANGE}D * usual, {_MIN_Z_SCORE} * sqrt(usual))"
    )
    outliers_df = rolling_stats_df.filter(
        f"seen = {2 * _NEIGHBOUR_WEEKS + 1} AND abs(visits - usual) > {threshold}"
    )
    return outliers_df.selectExpr(
        f"centre + {_WEEKS_PER_YEAR} AS week", f"{ratio('visits', 'usual')} AS factor"
    )

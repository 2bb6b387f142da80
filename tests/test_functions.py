from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from visitmart.functions.casts import as_day, as_time
from visitmart.functions.dates import minute_diff
from visitmart.functions.money import as_cents, cents_to_decimal
from visitmart.functions.rates import ratio, round_half_up
from visitmart.functions.text import quoted
from visitmart.operators.frames import create_small_df


@pytest.fixture(params=["spark", "large_scale"])
def apply(request):
    """Return a function that evaluates a SQL expression for each value of ``x``, parametrized over both sessions."""
    session = request.getfixturevalue(request.param)

    def evaluate(expression: str, values, dtype: str = "string") -> list:
        df = create_small_df(session, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate


def test_casts_preserve_wall_clock_time(apply):
    dst_gap_timestamps = ["2026-03-08T02:30:00", "2026-03-08T02:30:00+00:00"]
    assert apply(as_time("x"), dst_gap_timestamps) == [datetime(2026, 3, 8, 2, 30)] * 2
    assert apply(as_day("x"), ["1900-01-01", "2024-02-29"]) == [
        date(1900, 1, 1),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize("cast", [as_day, as_time])
def test_invalid_date_strings_cast_to_null(apply, cast):
    invalid_values = [
        None,
        "",
        "N/A",
        "0000-00-00",
        "13/31/2025",
        "2025-02-30",
        "2025",
        "2025-03",
        "today",
        "2025-03-01Tnoon",
    ]
    assert apply(cast("x"), invalid_values) == [None] * len(invalid_values)


def test_money_is_exact_to_the_cent(apply):
    amounts = {
        0.07: "0.07",
        1.15: "1.15",
        -278.39: "-278.39",
        0.125: "0.13",
        -0.125: "-0.13",
        9e15: "9000000000000000",
    }
    assert apply(cents_to_decimal(as_cents("x")), amounts, "double") == [
        Decimal(text) for text in amounts.values()
    ]
    assert (
        apply(as_cents("x"), [None, float("nan"), float("inf"), 1e16], "double")
        == [None] * 4
    )


def test_minute_diff_counts_wall_clock_minute_boundaries(apply):
    minutes_by_end_time = {
        "2026-03-08T01:59:59": 0,
        "2026-03-08T02:00:10": 1,
        "2026-03-08T03:59:00": 120,
        "2026-03-07T23:59:59": -120,
    }
    assert apply(
        minute_diff("TIMESTAMP_NTZ'2026-03-08 01:59:50'", as_time("x")),
        minutes_by_end_time,
    ) == list(minutes_by_end_time.values())


def test_ratio_rounds_floating_point_value_and_is_null_for_zero_denominator(apply):
    assert apply(round_half_up(ratio("57", "x"), 4), [800, 32, 0], "int") == [
        0.0712,
        1.7813,
        None,
    ]


def test_quoted_literals_round_trip(apply):
    for text in ["it's", "back\\slash", "${env:HOME}", "100%_\n"]:
        assert apply(quoted(text), [""]) == [text]

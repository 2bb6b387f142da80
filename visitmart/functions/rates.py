"""Division and rounding for reported rates."""


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for double-precision division that yields null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def minutes_to_hours(minutes: str) -> str:
    """Return SQL converting minutes to fractional hours."""
    return f"({minutes}) / 60D"


def round_half_up(value: str, places: int) -> str:
    """Return SQL that scales a double, rounds half up and scales it back.

    Spark's ``round(x, n)`` rounds a double's decimal string rather than its binary value, so near-ties
    such as 57/800 would round in the opposite direction.
    """
    return f"round(({value}) * {10**places}D) / {10**places}D"

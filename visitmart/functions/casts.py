"""Casts from raw landing values to typed values. Invalid values become null, with ANSI mode on or off."""


def as_time(text: str) -> str:
    """Cast an ISO string to ``timestamp_ntz``, dropping any time zone suffix and keeping the local time."""
    # Spark's cast alone would also accept a partial date with no day, such as '2025'.
    has_full_date = f"substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'"
    return f"CASE WHEN {has_full_date} THEN try_cast({text} AS timestamp_ntz) END"


def as_day(text: str) -> str:
    """Cast an ISO string to a date. Casting to a timestamp first rejects invalid trailing characters."""
    return f"CAST({as_time(text)} AS date)"


def as_integer(expr: str) -> str:
    """Cast a numeric expression to a 32-bit integer, or null on overflow."""
    return f"try_cast({expr} AS int)"

"""Date SQL expressions that are independent of the session time zone."""

from datetime import date

_ORIGIN = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"


def day_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def to_date_sql(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def month_start(day: str) -> str:
    return f"trunc({day}, 'month')"


def week_start(day: str) -> str:
    """Return SQL for the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def period_number(timestamp: str, length: str) -> str:
    """Return SQL for the index of the fixed-length period (e.g. ``7 DAY``) containing a timestamp."""
    return f"(({timestamp} - {_ORIGIN}) DIV INTERVAL {length})"


def minute_diff(start: str, end: str) -> str:
    """Return SQL counting the minute boundaries between two timestamps, so 10:00:50 to 10:01:10 is 1."""
    return f"{period_number(end, '1 MINUTE')} - {period_number(start, '1 MINUTE')}"


def calendar_attributes(day: str) -> dict[str, str]:
    """Map calendar attribute names to SQL expressions. Weeks are ISO weeks, and Sunday is day 0."""
    return {
        "year": f"year({day})",
        "quarter": f"quarter({day})",
        "month_number": f"month({day})",
        "month_name": f"date_format({day}, 'MMMM')",
        "month_start": month_start(day),
        "week_number": f"weekofyear({day})",
        "day_of_week_number": f"dayofweek({day}) - 1",
        "day_name": f"date_format({day}, 'EEEE')",
    }

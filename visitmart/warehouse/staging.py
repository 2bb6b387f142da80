"""Cast landed tables to their staging types.

Rows are never filtered or merged, and strings are never trimmed or case-normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.entities import Entity, FieldKind
from visitmart.functions.casts import as_day, as_integer, as_time
from visitmart.functions.money import CENTS_SUFFIX, as_cents
from visitmart.functions.text import quoted

_CASTS = {
    FieldKind.DAY: as_day,
    FieldKind.TIME: as_time,
    FieldKind.MONEY: as_cents,
    FieldKind.INTEGER: as_integer,
}
_COLUMN_RENAMES = {"status": "encounter_status"}

# Extra column holding a JSON object of values that can't be cast to their landed type, or null if there are none.
MISTYPED = "mistyped"


def cast_to_landed_type(expr: str, kind: FieldKind) -> str:
    """Return SQL that casts a JSON value's text to its landed type, or null on failure. 60.0 is a valid integer."""
    normalized_expr = (
        f"regexp_replace({expr}, '[.]0+$', '')" if kind is FieldKind.INTEGER else expr
    )
    return f"try_cast({normalized_expr} AS {kind.landed_type})"


def apply_landed_schema(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Cast an entity's string fields to their landed types, recording values that fail in ``mistyped``."""
    casts = {
        field: cast_to_landed_type(field, kind) for field, kind in entity.fields.items()
    }
    invalid_exprs = {
        field: f"IF({casts[field]} IS NULL, {field}, NULL)"
        for field in entity.fields_of(
            FieldKind.MONEY, FieldKind.INTEGER, FieldKind.FLAG
        )
    }
    struct_fields = ", ".join(
        f"{expr} AS {field}" for field, expr in invalid_exprs.items()
    )
    mistyped_expr = (
        f"nvl2(coalesce({', '.join(invalid_exprs.values())}), to_json(struct({struct_fields})), NULL)"
        if invalid_exprs
        else "NULL"
    )
    select_exprs = (f"{cast} AS {field}" for field, cast in casts.items())
    return raw_df.selectExpr(*select_exprs, f"string({mistyped_expr}) AS {MISTYPED}")


def cast_failure_conditions(entity: Entity) -> dict[str, str]:
    """Map each field that needs a cast to a SQL predicate that is true when the cast fails."""
    return {
        field: f"({field} IS NOT NULL AND {_CASTS[kind](field)} IS NULL)"
        for field, kind in entity.fields.items()
        if kind in _CASTS
    }


def has_cast_failure(entity: Entity) -> str:
    """Return a SQL predicate that is true when any value in a landed row fails to cast."""
    return f"({' OR '.join(cast_failure_conditions(entity).values()) or 'false'})"


def stage(entity: Entity, landed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast an entity's fields to their staging types, with amounts in cents. Extra columns are passed through.

    Failed casts produce null. In strict mode they fail the job instead, regardless of which columns are
    selected downstream. The error names the column but omits the value, which may contain PII.
    """
    if strict:
        for field, failure_condition in cast_failure_conditions(entity).items():
            message = quoted(f"unreadable value in {entity.name}.{field}")
            landed_df = landed_df.filter(
                f"assert_true(NOT {failure_condition}, {message}) IS NULL"
            )
    select_exprs = []
    for field, kind in entity.fields.items():
        alias = _COLUMN_RENAMES.get(field, field) + (
            CENTS_SUFFIX if kind is FieldKind.MONEY else ""
        )
        select_exprs.append(
            f"{_CASTS[kind](field) if kind in _CASTS else field} AS {alias}"
        )
    return landed_df.selectExpr(
        *select_exprs,
        *(column for column in landed_df.columns if column not in entity.fields),
    )

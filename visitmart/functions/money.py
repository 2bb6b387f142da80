"""Monetary amounts are computed in integer cents and displayed or stored as decimal(18,2).

Both representations are exact, but Spark adds 64-bit integers several times faster than wide decimals.
A cents column has the name of its decimal counterpart with a ``_cents`` suffix.
"""

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,2)"
CENTS_SUFFIX = "_cents"

# Below this magnitude, a double is precise to a small fraction of a cent.
_MAX_PRECISE_AMOUNT = 1e12


def as_cents(amount: str) -> str:
    """Return SQL rounding a raw double to cents, half away from zero; null if it doesn't fit decimal(18,2)."""
    return (
        f"CASE WHEN abs({amount}) < {_MAX_PRECISE_AMOUNT}D THEN CAST({amount} * 100 + signum({amount}) * 0.5D AS bigint)"
        f" ELSE CAST(try_cast({amount} AS {MONEY_TYPE}) * 100 AS bigint) END"
    )


def cents_to_decimal(cents: str) -> str:
    """Return SQL converting cents to decimal(18,2)."""
    return f"CAST({cents} * 0.01 AS {MONEY_TYPE})"


def convert_columns_to_currency(df: DataFrame) -> DataFrame:
    """Convert every ``_cents`` column to decimal(18,2) and drop the suffix."""
    if not any(name.endswith(CENTS_SUFFIX) for name in df.columns):
        return df
    return df.selectExpr(
        *(
            (
                f"{cents_to_decimal(name)} AS {name.removesuffix(CENTS_SUFFIX)}"
                if name.endswith(CENTS_SUFFIX)
                else name
            )
            for name in df.columns
        )
    )


def convert_columns_to_cents(df: DataFrame) -> DataFrame:
    """Convert every decimal(18,2) column to cents and add the ``_cents`` suffix."""
    if all(data_type != MONEY_TYPE for _, data_type in df.dtypes):
        return df
    return df.selectExpr(
        *(
            (
                f"CAST({name} * 100 AS bigint) AS {name}{CENTS_SUFFIX}"
                if data_type == MONEY_TYPE
                else name
            )
            for name, data_type in df.dtypes
        )
    )

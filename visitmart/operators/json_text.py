"""Split and canonicalize JSON strings entirely in the JVM, preserving numeric literals exactly.

Spark's parsers round-trip numbers through a double. Where that would change their text, numbers are
wrapped in marker-delimited strings before parsing and unwrapped afterwards.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

from visitmart.functions.text import STRICT_JSON_OPTIONS, parse_json, quoted

# Can't appear unescaped in JSON and sorts before any character that can, so a key sorts before keys it prefixes.
_KEY_TERMINATOR = "chr(1)"

_NUMBER_MARKER = uuid4().hex
_END_OF_VALUE = r"(?=\s*+[,}\]])"
_NUMBER = rf"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?{_END_OF_VALUE}"
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER})'
# Integers, and short decimals from 0.001 to ten million without redundant zeros, round-trip unchanged.
_ROUND_TRIP_SAFE_NUMBER = (
    rf"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{{1,7}}\.(?:0|\d{{0,6}}[1-9])){_END_OF_VALUE}"
)
_ROUND_TRIP_UNSAFE_NUMBER = (
    rf"[:,\[]\s*+(?=[-\d])(?!{_ROUND_TRIP_SAFE_NUMBER}){_NUMBER}"
)


def json_array_elements(
    json_sql: str,
    field: str | None = None,
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> str:
    """Build SQL that splits a JSON array, or the array in an object's ``field``, into compact JSON strings."""

    def build_parse_sql(source: str) -> str:
        if field is None:
            return parse_json(source, "array<string>", options)
        return f"{parse_json(source, f'{field} array<string>', options)}.{field}"

    lossless_sql = f"transform({build_parse_sql(_wrap_numbers(json_sql))}, element -> {_unwrap_numbers('element')})"
    return f"IF({json_sql} RLIKE {quoted(_ROUND_TRIP_UNSAFE_NUMBER)}, {lossless_sql}, {build_parse_sql(json_sql)})"


def with_sorted_keys(df: DataFrame, column: str) -> DataFrame:
    """Recursively sort the keys of single-line JSON strings, preserving nulls and values.

    The fast path reorders the fields of a compact, flat object whose commas are all field separators.
    Anything else falls back to a much slower round trip through a variant. Input that a variant can't
    represent, such as duplicate keys or malformed JSON, is left unchanged.
    """
    body_sql = f"substr({column}, 2, length({column}) - 2)"
    sorted_fields_sql = (
        f"""sort_array(split(replace(_inside, '":', {_KEY_TERMINATOR}), ','))"""
    )
    is_simple = " AND ".join(
        [
            f"{column} LIKE '{{%}}'",
            r"NOT (contains(_inside, '{') OR contains(_inside, '[') OR contains(_inside, '\\'))",
            # Every token must start with a quote and a letter, which rules out splits on a comma inside a string.
            """element_at(_pieces, 1) >= '"A' AND element_at(_pieces, -1) < '"{'""",
        ]
    )
    fast_path_sql = f"""concat('{{', replace(array_join(_pieces, ','), {_KEY_TERMINATOR}, '":'), '}}')"""
    variant_sql = _unwrap_numbers(f"to_json(try_parse_json({_wrap_numbers(column)}))")
    result_sql = f"IF({is_simple}, {fast_path_sql}, coalesce({variant_sql}, {column})) AS {column}"
    tokenized_df = df.selectExpr("*", f"{body_sql} AS _inside").selectExpr(
        "*", f"{sorted_fields_sql} AS _pieces"
    )
    return tokenized_df.selectExpr(
        *(result_sql if name == column else name for name in df.columns)
    )


def _wrap_numbers(json_sql: str) -> str:
    return f"""regexp_replace({json_sql}, {quoted(_NEXT_NUMBER)}, '$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')"""


def _unwrap_numbers(json_sql: str) -> str:
    return f"""replace(replace({json_sql}, '"{_NUMBER_MARKER}'), '{_NUMBER_MARKER}"')"""

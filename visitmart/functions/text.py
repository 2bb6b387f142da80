"""SQL builders for string literals, CASE expressions and JSON parsing."""

from collections.abc import Iterable, Mapping

# Spark's JSON parser is lenient by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quoted(value: str) -> str:
    """Quote and escape a string as a SQL literal, preventing Spark's variable substitution."""
    return (
        "'" + value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals."""
    return ", ".join(map(quoted, values))


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression returning the label of the first true condition, or null if none matches."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN {quoted(label)}"
            for label, condition in conditions.items()
        )
        + " END"
    )


def case_by_value(selector: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression mapping selector values to expressions, with null for unmapped values."""
    branches = " ".join(
        f"WHEN {quoted(value)} THEN {expr}" for value, expr in cases.items()
    )
    return f"CASE {selector} {branches} END"


def parse_json(
    text: str, schema: str, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> str:
    """Build a ``from_json`` expression with the given schema and parser options."""
    options_sql = quoted_list(part for option in options.items() for part in option)
    return f"from_json({text}, {quoted(schema)}, map({options_sql}))"

"""SQL fragments shared by several operators."""

from __future__ import annotations

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and makes it available by name in ``body``.

    Spark would otherwise re-evaluate an expression inside a lambda for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body

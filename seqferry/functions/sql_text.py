"""Helpers for building string literals in Spark SQL expressions."""

from collections.abc import Iterable
from string import Formatter


def literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def template(text: str) -> str:
    """Build a SQL expression that replaces each ``{name}`` placeholder in ``text`` with that column's value."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(text):
        parts.append(literal(literal_text))
        if column:
            parts.append(f"string(`{column}`)")
    return (
        f"concat_ws('', {', '.join(parts)})"
        if len(parts) > 1
        else "".join(parts) or "''"
    )

"""Helpers for rendering literals in SQL generated from rule tables and layouts."""

from collections.abc import Iterable


def literal(value: str | int | float) -> str:
    """Render a Python value as a SQL literal. Floats become DOUBLE literals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def sql_in(expression: str, values: Iterable[str | int]) -> str:
    """Build a SQL IN predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"

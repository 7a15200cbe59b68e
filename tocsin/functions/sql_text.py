"""Helpers for building expressions as SQL strings.

Wide expressions, such as sixteen features times a dozen classes, are built as strings. This costs
one JVM call per expression, whereas the Column API costs several per operator.
"""

from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, columns: Sequence[str]) -> str:
    """Return a temporary column name that does not collide with ``columns``, ignoring case."""
    existing_names = {name.lower() for name in columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced binary tree to limit nesting depth."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({balanced_sum_sql(terms[:mid])} + {balanced_sum_sql(terms[mid:])})"

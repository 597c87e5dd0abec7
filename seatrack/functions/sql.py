"""Helpers for converting Python values to Spark SQL and SQL expressions to columns."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Window frames.
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Sql(str):
    """A raw SQL expression that can be passed in place of a literal value."""


def literal(value: Sql | str | bool | int | float | date) -> str:
    """Render a value as a SQL literal. Naive datetimes are treated as UTC regardless of the session time zone."""
    if isinstance(value, Sql):
        return value
    if isinstance(value, str):
        # Escape $ because Spark applies ${...} variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        instant = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP '{instant.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"{value!r} cannot be written as an SQL constant")


def literals(values: Iterable) -> str:
    """Render values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def all_of(*conditions: str) -> str:
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(*conditions: str) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def over(keys: Iterable[str], order: Iterable[str], frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods such as ``agg`` and ``orderBy`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]

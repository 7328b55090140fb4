"""Expressions over listing values. Null and NaN count as missing, all other values as finite."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricing_lake.functions.codegen import wide_array_sql
from pricing_lake.schemas import SIZE_COLUMNS

# Centred values below this magnitude are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-6


def size_score() -> Column:
    """Return the sum of guests, bathrooms, bedrooms and beds, or null if any of them is null."""
    return F.expr(" + ".join(SIZE_COLUMNS))


def finite_sql(column: str) -> str:
    """Build SQL that casts a numeric or boolean column to double, replacing NaN with null."""
    return f"nanvl(CAST(`{column}` AS double), NULL)"


def finite(column: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return F.expr(finite_sql(column))


def is_finite(column: str) -> Column:
    """Check that the value is neither null nor NaN. The result is never null."""
    return F.expr(f"`{column}` IS NOT NULL AND NOT isnan(`{column}`)")


def differing_columns_sql(left: str, right: str, columns: Iterable[str]) -> str:
    """Build SQL for an array of the names of the columns that differ between two aliased rows.

    The comparison is null-safe: null equals only null, and NaN equals only NaN.
    """
    diff_exprs = (
        f"if({left}.`{column}` <=> {right}.`{column}`, NULL, '{column}')"
        for column in columns
    )
    return f"array_compact(array({', '.join(diff_exprs)}))"


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)"


def text_sql(text: str) -> str:
    """Quote text as a SQL literal. ``$`` is escaped to prevent ``${name}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def without_residue_sql(expression: str) -> str:
    """Wrap a SQL expression so that values within ``ZERO_TOLERANCE`` of zero become 0."""
    return f"if(abs({expression}) < {double_sql(ZERO_TOLERANCE)}, 0D, {expression})"


def array_with_zero_tolerance(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions, replacing near-zero values with 0."""
    return F.expr(wide_array_sql(map(without_residue_sql, expressions)))

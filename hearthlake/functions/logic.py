"""Null-safe column expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlake.schema import AVAILABLE


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_disallowed(column: str, allowed_values: Collection) -> Column:
    """Return whether a column's value is outside ``allowed_values``. Null is always allowed."""
    return is_true(~F.col(column).isin(*allowed_values))


def is_available() -> Column:
    """Return whether a listing's status is exactly ``available``."""
    return F.col("status").eqNullSafe(AVAILABLE)


def or_zero(column: str) -> Column:
    """Replace nulls with zero, e.g. in a count after an outer join, keeping the column name."""
    return F.coalesce(column, F.lit(0)).alias(column)

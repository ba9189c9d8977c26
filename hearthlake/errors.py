"""Data validation errors and assertions. A step that raises one of these publishes nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataError(Exception):
    """Rows or requests violate a constraint in an all-or-nothing operation."""


class VerificationError(Exception):
    """A job's output failed its verification check."""


def require_empty(
    rows: DataFrame, message: str, error_class: type[Exception] = VerificationError
) -> None:
    """Raise ``error_class`` with a sample row if ``rows`` is not empty."""
    sample_row = rows.first()
    if sample_row is not None:
        raise error_class(f"{message}, for example {sample_row.asDict(recursive=True)}")


def require_same_rows(actual: DataFrame, expected: DataFrame, message: str) -> None:
    """Raise ``VerificationError`` unless the DataFrames have the same rows, counting duplicates."""
    signed = actual.withColumn("sign", F.lit(1)).unionByName(
        expected.withColumn("sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*actual.columns).agg(F.sum("sign").alias("surplus"))
    require_empty(count_diffs.filter(F.col("surplus") != 0), message)

"""Hive-style partitioning on a single column, with partition pruning on read.

Data files retain every column, and folders are named after a derived partition column. Partitioning
on the raw value would make Spark convert empty strings to null, and names that differ only in case
or accents would collide on some file systems.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from hearthlake.database import ColumnRange
from hearthlake.sources.scratch import write_unmarked

# Values that are collision-free as folder names on any file system. All others are hashed.
_SAFE_LABEL_PATTERN = r"\A[a-z0-9]{1,40}\z"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by value (``status_is=sold``) or by month (``sale_date_month=202506``)."""

    column: str
    by_month: bool

    @classmethod
    def of(cls, ddl: str, column: str) -> "Partitioning":
        return cls(column, StructType.fromDDL(ddl)[column].dataType == DateType())

    @property
    def ddl(self) -> str:
        """DDL for the partition column that Spark derives from folder names."""
        return f"`{self._folder}` {'int' if self.by_month else 'string'}"

    def value(self) -> Column:
        """Return each row's logical partition value as a string."""
        column = F.col(self.column)
        return (
            F.date_format(column, "yyyy-MM") if self.by_month else column.cast("string")
        )

    def write(self, rows: DataFrame, path: str) -> None:
        """Rebalance and write so small partitions get one file each and large ones span tasks."""
        labelled_df = rows.withColumn(self._folder, self._label(F.col(self.column)))
        write_unmarked(labelled_df.hint("rebalance", self._folder), path, self._folder)

    def pruned(self, rows: DataFrame, column_range: ColumnRange | None) -> DataFrame:
        """Prune partitions outside ``column_range`` where possible and drop the partition column.

        ``rows`` must have been read with a schema that includes ``ddl``.
        """
        if (
            column_range
            and column_range.column == self.column
            and (self.by_month or column_range.low == column_range.high)
        ):
            rows = rows.filter(column_range.holds(F.col(self._folder), self._label))
        return rows.drop(self._folder)

    @property
    def _folder(self) -> str:
        return f"{self.column}_{'month' if self.by_month else 'is'}"

    def _label(self, value: object) -> Column:
        if self.by_month:
            return F.year(F.lit(value)) * 100 + F.month(F.lit(value))
        text = F.lit(value).cast("string")
        return F.when(text.rlike(_SAFE_LABEL_PATTERN), text).otherwise(
            F.sha2(text, 256)
        )

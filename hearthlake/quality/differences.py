"""Row-level diff between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import conform_to_schema


def diff_table(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changed rows, joining on the first column, which must be unique and non-null.

    Each row has ``row_id``, ``change_type`` (inserted, deleted or updated), ``changed_columns`` for
    updates, and the full ``old`` and ``new`` rows. Comparisons are exact and null-safe, and a
    column missing from one version is treated as null in that version.
    """
    merged_schema = dict(old.dtypes) | dict(new.dtypes)
    row_id = F.col(old.columns[0]).alias("row_id")
    before, after = (
        conform_to_schema(df, merged_schema).select(row_id, F.struct("*").alias(side))
        for df, side in ((old, "old"), (new, "new"))
    )
    old_row, new_row = F.col("old"), F.col("new")
    change_type = F.when(old_row.isNull(), "inserted").when(new_row.isNull(), "deleted")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in merged_schema
        )
    )
    return (
        before.join(after, "row_id", "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            "row_id",
            change_type.otherwise("updated").alias("change_type"),
            F.when(change_type.isNull(), changed_columns).alias("changed_columns"),
            "old",
            "new",
        )
    )

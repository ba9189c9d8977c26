"""Group multiple tables by multiple column sets in one job. All comparisons are null-safe."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.bit_sets import prefilter_by_hashes
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import create_literal_df, union_all
from hearthlake.sources.scratch import materialize


def unpivot_column_sets(
    df: DataFrame, column_sets: Mapping[int, Sequence[str]], *extra_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and column set, identified by ``set_no``.

    Value columns are named by data type and position in the set, such as ``bigint_0`` or
    ``string_1``, so results from different tables can be unioned and grouped together.

    Args:
        extra_exprs: SQL expressions for additional output columns.
    """
    dtypes = dict(df.dtypes)
    mappings = {
        set_no: {
            f"{dtypes[column]}_{index}": column for index, column in enumerate(columns)
        }
        for set_no, columns in column_sets.items()
    }
    value_columns = sorted(
        {column for mapping in mappings.values() for column in mapping}
    )
    stack_args = ", ".join(
        ", ".join(
            [
                str(set_no),
                *(f"`{mapping[c]}`" if c in mapping else "NULL" for c in value_columns),
            ]
        )
        for set_no, mapping in mappings.items()
    )
    aliases = ", ".join(f"`{column}`" for column in value_columns)
    return df.selectExpr(
        f"stack({len(mappings)}, {stack_args}) AS (set_no, {aliases})", *extra_exprs
    )


def with_labels(
    metrics: DataFrame, labels: Sequence[Sequence[str]], *label_columns: str
) -> DataFrame:
    """Left-join labels, as ``label_columns``, to the metrics whose ``set_no`` is their index."""
    rows = [
        dict(zip(label_columns, label), set_no=set_no)
        for set_no, label in enumerate(labels)
    ]
    ddl = ", ".join(["set_no int", *(f"{name} string" for name in label_columns)])
    labels_df = create_literal_df(metrics.sparkSession, rows, ddl)
    return labels_df.join(metrics, "set_no", "left").drop("set_no")


def fingerprint(columns: Sequence[str], *salt: str) -> str:
    """Return a SQL expression for a 64-bit hash of the columns and their null flags."""
    parts = (f"`{column}`, `{column}` IS NULL" for column in columns)
    return f"xxhash64({', '.join([*map(repr, salt), *parts])})"


def find_duplicate_groups(
    db: Database, groupings: Sequence[tuple[str, Sequence[str]]], *, with_nulls: bool
) -> DataFrame:
    """Return groups with more than one row, with their ``row_cnt`` and ``distinct_rows``.

    A group is identified by ``table_name``, ``columns`` (comma-separated) and ``values`` (strings).
    The first pass over each table shuffles only the grouping columns. Full rows are compared only
    within the groups it finds, and not at all if the table has no other columns.

    Args:
        groupings: Pairs of table name and grouping columns.
        with_nulls: If true, include every group with a null in its key, even single-row groups.
            If false, exclude them all.
    """
    tasks = {
        index: partial(
            _find_table_duplicate_groups, db[name], name, columns, with_nulls
        )
        for index, (name, columns) in enumerate(groupings)
    }
    return union_all(run_concurrently(db.spark, tasks).values())


def _find_table_duplicate_groups(
    table: DataFrame, name: str, columns: Sequence[str], with_nulls: bool
) -> DataFrame:
    has_null = F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))
    is_reported = has_null | (F.col("row_cnt") > 1)
    rows = table if with_nulls else table.filter(~has_null)
    if len(columns) < len(table.columns):
        group_counts = rows.groupBy(*columns).agg(F.count("*").alias("row_cnt"))
        key_hash = f"{fingerprint(columns)} AS _hash"
        candidate_hashes = materialize(
            group_counts.filter(is_reported).selectExpr(key_hash)
        )
        rows = prefilter_by_hashes(rows.selectExpr("*", key_hash), candidate_hashes)
    distinct_rows = rows.groupBy(*table.columns).agg(F.count("*").alias("row_cnt"))
    groups = distinct_rows.groupBy(*columns).agg(
        F.sum("row_cnt").alias("row_cnt"), F.count("*").alias("distinct_rows")
    )
    return groups.filter(is_reported).select(
        F.lit(name).alias("table_name"),
        F.lit(",".join(columns)).alias("columns"),
        F.array(*(F.col(column).cast("string") for column in columns)).alias("values"),
        has_null.alias("has_null"),
        "row_cnt",
        "distinct_rows",
    )

"""Exact and approximate column profiling. Each table is scanned once for all of its columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.frames import union_all
from hearthlake.quality.groups import with_labels
from hearthlake.schema import BASE_TABLES

MAIN_TABLES = ("neighborhoods", "homes", "listings", "favorites", "sale_transactions")

# Join and grouping keys that are prone to data skew.
SKEW_PRONE_COLUMNS = {
    "homes": ("agent_id", "neighborhood_id"),
    "listings": ("property_id",),
    "inspections": ("buyer_id", "property_id"),
    "sale_transactions": ("buyer_id", "property_id"),
    "favorites": ("buyer_id", "property_id"),
}

_LABEL_COLUMNS = ["table_name", "column_name"]


def table_stats(db: Database, tables: Sequence[str] = MAIN_TABLES) -> DataFrame:
    """Compute exact row, null and distinct counts and the min and max of every column."""

    def encode_by_type(value: Column, data_type: str) -> list[Column]:
        field_types = {"whole": "bigint", "fraction": "double", "text": "string"}
        target_field = {"int": "whole", "bigint": "whole", "double": "fraction"}.get(
            data_type, "text"
        )
        return [
            (value if name == target_field else F.lit(None))
            .cast(field_type)
            .alias(name)
            for name, field_type in field_types.items()
        ]

    unpivoted, labels = _unpivot(
        db, {name: db[name].columns for name in tables}, encode_by_type
    )
    numeric_value = F.coalesce(F.col("whole").cast("double"), "fraction")
    is_null = numeric_value.isNull() & F.col("text").isNull()
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("set_no")
        .agg(
            F.sum("count").alias("row_cnt"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_cnt"),
            F.count_if(~is_null).alias("distinct_cnt"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )
    profile = with_labels(stats, labels, *_LABEL_COLUMNS)
    return profile.fillna(0, ["row_cnt", "null_cnt", "distinct_cnt"])


def approx_distinct_stats(
    db: Database, tables: Sequence[str] = tuple(BASE_TABLES), sketch_bits: int = 14
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column.

    Only HyperLogLog sketches are shuffled. The standard error is about 0.8% at the default size.
    """

    def encode_as_hash(value: Column, _: str) -> list[Column]:
        return [F.when(value.isNotNull(), F.xxhash64(value)).alias("hash")]

    unpivoted, labels = _unpivot(
        db, {name: db[name].columns for name in tables}, encode_as_hash
    )
    stats = unpivoted.groupBy("set_no").agg(
        F.count("*").alias("row_cnt"),
        F.count_if(F.col("hash").isNull()).alias("null_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", sketch_bits)).alias(
            "distinct_est"
        ),
    )
    return with_labels(stats, labels, *_LABEL_COLUMNS).fillna(0)


def approx_common_values(
    db: Database,
    columns: Mapping[str, Sequence[str]] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.004,
) -> DataFrame:
    """Return the ids estimated to occur in at least ``min_share`` of a column's non-null rows.

    The frequent-items sketch is sized to keep the count error below a tenth of that share.
    """
    top_k = int(1 / min_share) + 1
    unpivoted, labels = _unpivot(
        db, columns, lambda value, _: [value.cast("bigint").alias("id")]
    )
    sketches = (
        unpivoted.dropna()
        .groupBy("set_no")
        .agg(
            F.count("*").alias("value_rows"),
            F.expr(f"approx_top_k(id, {top_k}, {30 * top_k})").alias("top"),
        )
    )
    return (
        with_labels(sketches, labels, *_LABEL_COLUMNS)
        .select("*", F.inline("top").alias("common_id", "rows_est"))
        .filter(F.col("rows_est") >= F.col("value_rows") * min_share)
        .select(*_LABEL_COLUMNS, "common_id", "value_rows", "rows_est")
    )


def _unpivot(
    db: Database,
    columns: Mapping[str, Sequence[str]],
    encode: Callable[[Column, str], list[Column]],
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Unpivot the columns to one row per value, encoded with ``encode(value, type)``.

    Also returns the ``(table, column)`` labels, indexed by ``set_no``.
    """
    labels, unpivoted_dfs = [], []
    for name, column_names in columns.items():
        dtypes, structs = dict(db[name].dtypes), []
        for column in column_names:
            set_no = F.lit(len(labels)).alias("set_no")
            structs.append(F.struct(set_no, *encode(F.col(column), dtypes[column])))
            labels.append((name, column))
        unpivoted_dfs.append(db[name].select(F.inline(F.array(*structs))))
    return union_all(unpivoted_dfs), labels

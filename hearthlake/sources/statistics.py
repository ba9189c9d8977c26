"""Column statistics stored with a table and updated incrementally, without a full table scan.

Each data file is summarized once at write time with counts, min/max values and a HyperLogLog
sketch. Table-level statistics are computed by merging the summaries of the active files. All
statistics are exact except the distinct count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from hearthlake.operators.frames import create_empty_df, create_literal_df, union_all
from hearthlake.sources.manifest import FILE_COLUMN, Part, StoredTable, file_path

# The distinct count estimate is accurate to within the larger of these two tolerances. The relative
# tolerance is six standard errors for a sketch with 2**14 registers.
ALLOWED_RELATIVE_ERROR = 0.05
ALLOWED_ABSOLUTE_ERROR = 2
_SKETCH_BITS = 14

_SUMMARY_SCHEMA = (
    "column_name string, row_cnt bigint, null_cnt bigint, min_number double, max_number double, "
    "min_text string, max_text string, sketch binary"
)
_STATISTICS_SCHEMA = f"{_SUMMARY_SCHEMA}, distinct_est bigint, allowed_error_share double, allowed_error_values int"


def read_statistics(
    spark: SparkSession, tables: Mapping[str, StoredTable]
) -> DataFrame:
    """Return one row per column for each table with statistics, without reading data files."""
    stats_dfs = (
        read_merged_summaries(spark, table).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
        if table.statistics
    )
    empty_df = create_empty_df(spark, f"table_name string, {_STATISTICS_SCHEMA}")
    return union_all([empty_df, *stats_dfs]).drop("sketch")


def read_merged_summaries(spark: SparkSession, table: StoredTable) -> DataFrame:
    return spark.read.schema(_STATISTICS_SCHEMA).parquet(table.statistics)


def read_part_summaries(spark: SparkSession, part: Part) -> DataFrame:
    """Read the stored summaries for the active files in ``part``."""
    summaries_df = spark.read.schema(
        f"{FILE_COLUMN} string, {_SUMMARY_SCHEMA}"
    ).parquet(part.summaries)
    if part.files is None:
        return summaries_df
    active_files_df = create_literal_df(
        spark, [{FILE_COLUMN: path} for path in part.files], f"{FILE_COLUMN} string"
    )
    return summaries_df.join(active_files_df, FILE_COLUMN, "left_semi")


def summarize_files(rows: DataFrame) -> DataFrame:
    """Summarize each data column per ``FILE_COLUMN`` in one pass, shuffling only the aggregates."""
    summary_exprs = [
        _build_summary_expr(field) for field in rows.schema if field.name != FILE_COLUMN
    ]
    per_file_df = rows.groupBy(FILE_COLUMN).agg(
        F.array(*summary_exprs).alias("columns")
    )
    return per_file_df.select(file_path(), F.inline("columns"))


def merge(
    spark: SparkSession, summaries: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Merge summaries into one row per column, with a distinct count estimate and error bounds.

    Every column in ``columns`` gets a row, even if the table is empty.
    """
    default_rows = [
        {"column_name": name, "row_cnt": 0, "null_cnt": 0} for name in columns
    ]
    # An all-null union would produce a sketch of a different size that later sketches cannot be
    # merged with, so return null instead.
    sketch = F.when(F.count("sketch") > 0, F.hll_union_agg("sketch"))
    return (
        union_all([create_literal_df(spark, default_rows, _SUMMARY_SCHEMA), *summaries])
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_cnt", "null_cnt")),
            *(F.min(name).alias(name) for name in ("min_number", "min_text")),
            *(F.max(name).alias(name) for name in ("max_number", "max_text")),
            sketch.alias("sketch"),
            F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("distinct_est"),
            F.lit(ALLOWED_RELATIVE_ERROR).alias("allowed_error_share"),
            F.lit(ALLOWED_ABSOLUTE_ERROR).alias("allowed_error_values"),
        )
    )


def _build_summary_expr(field: StructField) -> Column:
    column = F.col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    min_max_exprs = (
        (agg_func(column) if matches_type else F.lit(None))
        .cast(data_type)
        .alias(f"{agg_name}_{suffix}")
        for suffix, data_type, matches_type in (
            ("number", "double", is_numeric),
            ("text", "string", not is_numeric),
        )
        for agg_name, agg_func in (("min", F.min), ("max", F.max))
    )
    sketch = F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_cnt"),
        F.count_if(column.isNull()).alias("null_cnt"),
        *min_max_exprs,
        F.when(F.count(column) > 0, sketch).alias("sketch"),
    )

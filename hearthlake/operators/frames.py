"""Helpers for creating and combining DataFrames and estimating their size."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame from mappings, filling missing columns with null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS STRUCT<{ddl}>))) LIMIT 0")


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling those missing from ``df`` with null."""
    existing_names = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_names else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in column_types.items()
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    return sum(
        map(
            _estimate_plan_bytes,
            _scala_seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def get_input_folder_names(df: DataFrame) -> set[str] | None:
    """Return the basename of every path read by ``df`` and its subqueries.

    Returns None if any input is an RDD, whose paths are not visible in the plan.
    """
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan, *_scala_seq_to_list(plan.subqueriesAll())]
    leaves = [
        (leaf.nodeName(), leaf)
        for subplan in plans
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
    ]
    if any("RDD" in node_name for node_name, _ in leaves):
        return None
    relations = [
        leaf.relation() for node_name, leaf in leaves if node_name == "LogicalRelation"
    ]
    return {
        path.getName()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
        for path in _scala_seq_to_list(relation.location().rootPaths())
    }


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def is_broadcastable(df: DataFrame, copies: int = 1) -> bool:
    """Check whether the estimated input or output size of ``df`` fits the broadcast threshold.

    Args:
        copies: Number of copies that must fit within the threshold.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold() // copies
    if estimate_input_bytes(df) <= threshold:
        return True
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    if is_broadcastable(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df

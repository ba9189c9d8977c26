"""Row numbers, ranks and running aggregates over groups of any size.

A window function processes each group in a single task. These operators instead split the sorted
rows into range partitions of similar size, regardless of group boundaries. They compute results
within each partition, then apply offsets from a summary that has one row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlake.operators.frames import get_shuffle_partitions
from hearthlake.sources.scratch import materialize

SortKeys = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the preceding rows of a group."""

    value: Column
    within: Sequence[str]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def sum_before(value: Column, within: Sequence[str] = ()) -> RunningAggregate:
    """Define a sum over the preceding rows in each ``within`` group; 0 if there are none."""
    return RunningAggregate(
        value,
        within,
        F.sum,
        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    )


def count_before(within: Sequence[str] = ()) -> RunningAggregate:
    """Define a count of the preceding rows in each ``within`` group."""
    return sum_before(F.lit(1), within)


def max_before(value: Column, within: Sequence[str] = ()) -> RunningAggregate:
    """Define a maximum over the preceding rows in each ``within`` group; null if there are none."""
    return RunningAggregate(value, within, F.max, F.greatest)


def min_before(value: Column, within: Sequence[str] = ()) -> RunningAggregate:
    """Define a minimum over the preceding rows in each ``within`` group; null if there are none."""
    return RunningAggregate(value, within, F.min, F.least)


def number_rows(
    df: DataFrame, order_by: SortKeys, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order, using one shuffle.

    The rows are materialized, so every consumer of the result sees the same numbers.
    """
    return number_and_count(df, order_by, output_col, start).rows


def number_and_count(
    df: DataFrame, order_by: SortKeys, output_col: str, start: int = 1
) -> NumberedRows:
    """Return the result of ``number_rows`` together with the last row number assigned."""
    partitioned = materialize(_range_partition(df, order_by))
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_number = {}, start
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_place") + F.expr(f"array({literals})[_slice]")
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop("_slice", "_place"),
        next_number - 1,
    )


def with_running_aggregates(
    df: DataFrame, order_by: SortKeys, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, computed over the rows before the current one.

    Only identical rows may tie in ``order_by``, and it must begin with each aggregate's ``within``.
    """
    local_aggs = {
        name: agg.aggregate(agg.value).over(
            _preceding_rows_window(["_slice", *agg.within], ["_place"])
        )
        for name, agg in aggregates.items()
    }
    # Repartition by id to keep each range in its own partition; hashing would cause collisions.
    repartitioned = _range_partition(df, order_by).repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    local_results = materialize(repartitioned.withColumns(local_aggs))
    global_aggs = {}
    for name, agg in aggregates.items():
        is_same_group = F.lit(True)
        for column in agg.within:
            is_same_group &= F.col(column).eqNullSafe(F.col("_carried")[column])
        global_aggs[name] = agg.combine(
            F.col(name), F.when(is_same_group, F.col("_carried")[name])
        )
    joined = local_results.join(
        F.broadcast(_compute_partition_offsets(local_results, aggregates)), "_slice"
    )
    return joined.withColumns(global_aggs).drop("_slice", "_place", "_carried")


def rank_descending(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    identity: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``, nulls first, with gaps after ties.

    ``identity`` must be unique within a group, which lets a large tie span several partitions.
    """
    counted = with_running_aggregates(
        df,
        [*within, F.desc_nulls_first(value_col), identity],
        _ahead=count_before(within),
        _tied_ahead=count_before([*within, value_col]),
    )
    rank = F.col("_ahead") - F.col("_tied_ahead") + 1
    return counted.withColumn(output_col, rank).drop("_ahead", "_tied_ahead")


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: SortKeys,
    n: int = 1,
    output_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with row numbers in ``output_col`` if given.

    For ``n`` up to 1,000 Spark applies this limit before the shuffle as well, so a skewed group
    shuffles only ``n`` rows from each input partition.
    """
    row_number_col = output_col or "_place"
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)),
    )
    return numbered.filter(F.col(row_number_col) <= n).drop("_place")


def _range_partition(df: DataFrame, order_by: SortKeys) -> DataFrame:
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return ordered.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


def _preceding_rows_window(within: Sequence[str], order_by: SortKeys) -> WindowSpec:
    return (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_partition_offsets(
    local_results: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Return each partition's first group and that group's aggregates over earlier partitions.

    Only a partition's last group can continue into the next, so two rows per partition suffice.
    """
    group_cols = list(
        dict.fromkeys(column for agg in aggregates.values() for column in agg.within)
    )
    inclusive_aggs = {
        name: agg.combine(F.col(name), agg.value) for name, agg in aggregates.items()
    }

    def build_boundary(is_end: bool) -> Column:
        values = (
            F.when(F.lit(is_end), value).alias(name)
            for name, value in inclusive_aggs.items()
        )
        return F.struct(F.lit(is_end).alias("_is_end"), *group_cols, *values)

    boundary_pair = F.array(
        F.min_by(build_boundary(False), "_place"),
        F.max_by(build_boundary(True), "_place"),
    )
    boundaries = (
        local_results.groupBy("_slice")
        .agg(boundary_pair.alias("ends"))
        .select("_slice", F.inline("ends"))
    )
    offsets = {
        name: agg.aggregate(F.col(name)).over(
            _preceding_rows_window(agg.within, ["_slice", "_is_end"])
        )
        for name, agg in aggregates.items()
    }
    partition_starts = boundaries.withColumns(offsets).filter(~F.col("_is_end"))
    return partition_starts.select(
        "_slice", F.struct(*group_cols, *aggregates).alias("_carried")
    )

"""Table layouts that reduce report scans and shuffles: partitioning, bucketing and statistics."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.changes.deletes import delete_properties
from hearthlake.changes.homes import onboard_properties
from hearthlake.changes.listings import (
    purge_stale_listings,
    relist_properties,
    stage_unlisted_homes,
)
from hearthlake.changes.neighborhoods import add_neighborhoods
from hearthlake.changes.sales import record_sales
from hearthlake.database import Change, Database, Layout
from hearthlake.errors import require_same_rows
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import union_all
from hearthlake.reports.agents import idle_agents
from hearthlake.reports.homes import unlisted_properties
from hearthlake.reports.neighborhoods import expensive_neighborhoods
from hearthlake.reports.sales import recent_large_sales
from hearthlake.sources.buckets import with_buckets, write_bucketed
from hearthlake.sources.filesystem import require_disjoint_paths
from hearthlake.sources.manifest import FILE_COLUMN, StoredTable
from hearthlake.sources.scratch import resolve_output_folder, scratch_scope
from hearthlake.sources.statistics import read_statistics
from hearthlake.sources.warehouse import Warehouse, open_database, read_manifest

PARTITION_COLUMNS = {"listings": "status", "sale_transactions": "sale_date"}
UNPARTITIONED_TABLES = (
    "buyers",
    "homes",
    "sellers",
    "inspections",
    "mortgages",
    "favorites",
)
PROFILED_TABLES = ("neighborhoods", "homes", "listings")

# Maps each bucket key to the tables joined on it and the non-key columns that reports read.
BUCKETED_COLUMNS = {
    "neighborhood_id": {"homes": ["price"], "neighborhoods": ["name"]},
    "property_id": {"homes": ["agent_id"], "listings": ["status"]},
}


def store_tables(db: Database, layouts: Mapping[str, Layout]) -> Change:
    """Rewrite the named tables in the given layouts without changing their rows."""
    return Change(
        replaced={name: db[name] for name in layouts}, layouts=layouts, screened=True
    )


def bucketed_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket homes, neighborhoods and listings by their join keys and run reports on them.

    Returns the rows of ``expensive_neighborhoods`` and ``idle_agents``, labeled by ``report``.
    Later runs can reuse the bucketed tables through ``with_buckets(db, out_dir)``.
    """
    db = open_database(spark, data_dir)
    root = resolve_output_folder(spark, out_dir, "buckets")
    require_disjoint_paths(spark, root, data_dir)
    write_tasks = {}
    for key, tables in BUCKETED_COLUMNS.items():
        projected = {
            name: db[name].select(key, *columns) for name, columns in tables.items()
        }
        write_tasks[key] = partial(write_bucketed, projected, key, root, buckets)
    run_concurrently(spark, write_tasks)
    bucketed_db = with_buckets(db, root)
    return union_all(
        report(bucketed_db).select(F.lit(report.__name__).alias("report"), "*")
        for report in (expensive_neighborhoods, idle_agents)
    )


def maintain_partitioned_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Partition listings by status and sales by month, then apply a series of changes.

    The changes purge stale listings, record sales and delete homes. Each stage is published
    atomically and rewrites only the files that contain a changed row. Three reports are then
    validated against the same changes applied to the unpartitioned tables. Returns ``row_cnt``,
    ``rows_in``, ``rows_out`` and ``files_changed`` for each stage and partition.
    Later jobs on the warehouse at ``out_dir`` preserve the partitioning.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "partitioned"), data_dir
    )
    layouts = {name: Layout(column) for name, column in PARTITION_COLUMNS.items()}
    layouts |= dict.fromkeys(UNPARTITIONED_TABLES, Layout())
    jobs = [
        (purge_stale_listings, {"as_of": as_of}),
        (record_sales, {}),
        (delete_properties, {}),
    ]
    stages = [warehouse.run("store_tables", store_tables, layouts=layouts)]
    stages += [warehouse.run(job.__name__, job, **options) for job, options in jobs]
    with scratch_scope():
        base_db = warehouse.starting_point()
        for job, options in jobs:
            base_db = base_db.apply(job(base_db, **options))
        for report in (
            partial(recent_large_sales, as_of=as_of),
            unlisted_properties,
            idle_agents,
        ):
            require_same_rows(
                report(stages[-1].db), report(base_db), "Partitions changed a report"
            )
    return _diff_partitions(spark, [stage.stored for stage in stages])


def maintain_stored_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Store three tables with column statistics, then add neighborhoods, homes and listings.

    Each stage publishes the statistics with its data, updating them incrementally from new rows.
    Returns the stored statistics of every column after each stage. Later jobs on the warehouse at
    ``out_dir`` keep them up to date, including after updates and deletes.
    """

    def relist(db: Database, as_of: date) -> Change:
        return relist_properties(db, stage_unlisted_homes(db), as_of)

    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "profiled"), data_dir
    )
    layouts = {name: Layout(statistics=True) for name in PROFILED_TABLES}
    stages = [
        warehouse.run("store_tables", store_tables, layouts=layouts),
        warehouse.run("add_neighborhoods", add_neighborhoods),
        warehouse.run("onboard_properties", onboard_properties),
        warehouse.run("relist_properties", relist, as_of=as_of),
    ]
    return union_all(
        read_statistics(spark, stage.stored).select(
            F.lit(stage_index).alias("stage"),
            *("table_name", "column_name", "row_cnt", "null_cnt", "distinct_est"),
            *("min_number", "max_number", "min_text", "max_text"),
        )
        for stage_index, stage in enumerate(stages)
    )


def stored_stats(
    spark: SparkSession, data_dir: str, step: str | None = None
) -> DataFrame:
    """Return a warehouse's stored statistics and their error bounds without scanning the tables."""
    return read_statistics(spark, read_manifest(spark, data_dir, step).tables)


def _diff_partitions(
    spark: SparkSession, stages: Sequence[Mapping[str, StoredTable]]
) -> DataFrame:
    """Compare the ids and files in each partition with those of the previous stage."""
    group_cols = ["table_name", "partition_value"]

    def scan_entries(stage: int, name: str) -> DataFrame:
        df = stages[stage][name].scan(spark, with_file=True)
        return df.select(
            F.lit(name).alias("table_name"),
            stages[stage][name].partitioning.value().alias("partition_value"),
            F.expr(
                f"stack(2, {df.columns[0]}, NULL, NULL, {FILE_COLUMN}) AS (id, file)"
            ),
            F.lit(2 << stage).alias("seen"),
        )

    # Build a presence bitmask for each id and file in a partition, with one bit per stage.
    # Bit 0 stays unset to represent the empty state before the first stage.
    entries = union_all(
        scan_entries(i, name) for i in range(len(stages)) for name in PARTITION_COLUMNS
    )
    bitmasks = entries.groupBy(*group_cols, "id", "file").agg(
        F.bit_or("seen").alias("seen")
    )
    in_previous, in_current = (
        F.bit_get("seen", F.col("stage") + offset) == 1 for offset in (0, 1)
    )
    is_row = F.col("file").isNull()
    return (
        bitmasks.withColumn(
            "stage", F.explode(F.sequence(F.lit(0), F.lit(len(stages) - 1)))
        )
        .filter(in_previous | in_current)
        .groupBy("stage", *group_cols)
        .agg(
            F.count_if(is_row & in_current).alias("row_cnt"),
            F.count_if(is_row & ~in_previous).alias("rows_in"),
            F.count_if(is_row & ~in_current).alias("rows_out"),
            F.bool_or(~is_row & (in_previous != in_current)).alias("files_changed"),
        )
    )

"""Test that partitioning, bucketing and stored statistics affect scans but not query results."""

import re
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from hearthlake import Warehouse, open_database
from hearthlake.changes.deletes import delete_where
from hearthlake.changes.rows import insert_rows
from hearthlake.database import Layout
from hearthlake.plans import layouts
from hearthlake.quality.profile import table_stats
from hearthlake.reports.agents import idle_agents
from hearthlake.reports.neighborhoods import expensive_neighborhoods
from hearthlake.reports.sales import recent_large_sales
from hearthlake.sources import statistics
from hearthlake.sources.buckets import with_buckets, write_bucketed
from tests.support import assert_rows, interrupted_at, rows, settings

STATUSES = [
    None,
    "",
    "available",
    "Available",
    "available ",
    "é",
    "é",
    "a/b",
    "007",
    "7",
]
STATUSES += ["__HIVE_DEFAULT_PARTITION__", "long" * 200]


def count_scanned_files(df) -> int:
    """Execute the query and return the number of files read by its scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numFiles").value() for i in range(scans.size())
    )


def get_shuffle_keys(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_partitioning_prunes_reads_and_preserves_values(spark, folder, out):
    dates = [
        None,
        date(1, 1, 1),
        date(2025, 4, 30),
        date(2025, 5, 1),
        date(2025, 5, 20),
    ]
    listings = [(i, 1, None, status) for i, status in enumerate(STATUSES)]
    sales = [
        (i, None, None, 5e5, sale_date)
        for i, sale_date in enumerate([*dates, date(2026, 1, 1)])
    ]
    table_layouts = {
        name: Layout(column) for name, column in layouts.PARTITION_COLUMNS.items()
    }
    warehouse = Warehouse(
        spark, out, folder(listings=listings, sale_transactions=sales)
    )
    warehouse.run("store", layouts.store_tables, layouts=table_layouts)
    db = open_database(spark, out)
    assert_rows(db["listings"], listings)
    assert_rows(db["sale_transactions"], sales)
    assert count_scanned_files(db["listings"]) == len(STATUSES)
    for status in ("available", "", "007"):
        filtered_df = db.between("listings", "status", status, status)
        assert count_scanned_files(filtered_df) == 1 and rows(
            filtered_df, "status"
        ) == [(status,)]
    assert (
        count_scanned_files(recent_large_sales(db).coalesce(1).groupBy().count()) == 2
    )
    assert rows(recent_large_sales(db), "transaction_id") == [(5,), (4,)]


def test_bucketed_reports_avoid_shuffle_on_bucket_key(spark, data_root, at_scale, out):
    data_dir = str(data_root / "sf0.001")
    layouts.bucketed_reports(spark, data_dir, out)
    db = open_database(spark, data_dir)
    # Hot-key rows are aggregated map-side, and only the partial aggregates are shuffled.
    colocated = with_buckets(db, out).colocated
    db_without_hot_keys = replace(
        db, colocated={key: subsets[:1] for key, subsets in colocated.items()}
    )
    for report, key in (
        (expensive_neighborhoods, "neighborhood_id"),
        (idle_agents, "property_id"),
    ):
        assert key in get_shuffle_keys(report(db))
        assert key not in get_shuffle_keys(report(db_without_hot_keys))


def test_bucketing_isolates_hot_keys_and_restores_dropped_catalog_entry(
    spark, database, out
):
    homes_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 12 WHEN 1 THEN id END AS key"
    )
    places_df = spark.range(20).toDF("key")
    version = write_bucketed(
        {"homes": homes_df, "places": places_df}, "key", out, buckets=4
    )
    table_name = version.catalog_name("homes")
    assert (
        dict(spark.sql(f"DESCRIBE EXTENDED {table_name} key").collect())["max"] == "898"
    )
    spark.sql(f"DROP TABLE {table_name}")
    db = with_buckets(database(), out)
    bucketed, hot = db.colocated["key"]
    assert bucketed["homes"].count() == 300 and len(bucketed["homes"].inputFiles()) == 4
    assert rows(hot["places"]) == [(12,)]
    joined_df = db.per_key(
        "key", lambda subset: subset["homes"].join(subset["places"], "key")
    )
    assert_rows(joined_df, rows(homes_df.join(places_df, "key")))
    assert not db.with_tables(homes=homes_df).colocated


def assert_statistics_match(stats_df, db, tables) -> None:
    exact_stats = {
        tuple(row[:2]): row.asDict() for row in table_stats(db, tables).collect()
    }
    actual_stats = {
        (row.table_name, row.column_name): row.asDict() for row in stats_df.collect()
    }
    assert actual_stats.keys() == exact_stats.keys()
    for column, expected in exact_stats.items():
        distinct_count = expected.pop("distinct_cnt")
        assert expected.items() <= actual_stats[column].items()
        assert (
            abs(actual_stats[column]["distinct_est"] - distinct_count)
            <= 0.05 * distinct_count
        )


def test_stored_statistics_stay_accurate_after_three_appends(spark, data_root, out):
    stage_stats_df = layouts.maintain_stored_stats(
        spark, str(data_root / "sf0.01"), out
    )
    for stage, step in ((0, "store_tables"), (3, "relist_properties")):
        db = open_database(spark, out, step)
        assert_statistics_match(
            stage_stats_df.filter(f"stage = {stage}"), db, layouts.PROFILED_TABLES
        )
    latest_stats_df = layouts.stored_stats(spark, out)
    assert set(
        rows(latest_stats_df, "allowed_error_share", "allowed_error_values")
    ) == {(0.05, 2)}
    assert not set(latest_stats_df.inputFiles()) & set(db["homes"].inputFiles())


def test_statistics_scan_each_file_once_and_reflect_deletes(
    spark, folder, out, monkeypatch
):
    row_counts = []
    original_summarize = statistics.summarize_files
    monkeypatch.setattr(
        statistics,
        "summarize_files",
        lambda df: row_counts.append(df.count()) or original_summarize(df),
    )
    warehouse = Warehouse(spark, out, folder(schools=[(1, "A"), (2, "")]))
    warehouse.run(
        "store", layouts.store_tables, layouts={"schools": Layout(statistics=True)}
    )
    new_rows = [{"school_id": 9, "name": "A", "rating": 3}]
    db = warehouse.run("add", insert_rows, table="schools", rows=new_rows).db
    delete_args = {"table": "schools", "condition": F.col("school_id") == 1}
    with interrupted_at("delete"):
        warehouse.run("delete", delete_where, **delete_args)
    assert_statistics_match(layouts.stored_stats(spark, out), db, ["schools"])
    db = warehouse.run("delete", delete_where, **delete_args).db
    assert_statistics_match(layouts.stored_stats(spark, out), db, ["schools"])
    assert row_counts == [2, 1, 1, 1]

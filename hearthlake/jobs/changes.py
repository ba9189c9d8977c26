"""Jobs that apply changes to the tables read from a data directory.

Each job leaves ``data_dir`` unmodified and atomically publishes the changed tables and rejected
requests to a warehouse. Reruns against the same warehouse are idempotent: a request-driven job
processes only new requests and returns the results of its latest step.
In addition to the options of its operation in ``hearthlake.changes``, a job accepts:

out_dir:
    The warehouse directory, which can be the ``data_dir`` of the next job. Defaults to a new
    directory under ``spark.checkpoint.dir``.
request_log:
    A Parquet request log to process instead of the one in ``data_dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthlake.changes import (
    agents,
    audit,
    buyers,
    deletes,
    feed,
    homes,
    keys,
    listing_guard,
    listing_moves,
    listings,
    neighborhoods,
    row_by_row,
    rows,
    sales,
)
from hearthlake.database import Change
from hearthlake.operators.joins import flag_present
from hearthlake.plans.replay import log
from hearthlake.schema import AUDIT
from hearthlake.sources.scratch import frees_scratch, resolve_output_folder
from hearthlake.sources.warehouse import Published, Warehouse, open_database


def _run_and_publish(
    spark: SparkSession,
    data_dir: str,
    operation: Callable[..., Change],
    out_dir: str | None = None,
    request_log: str | None = None,
    **options,
) -> Published:
    warehouse_dir = resolve_output_folder(spark, out_dir, operation.__name__)
    warehouse = Warehouse(spark, warehouse_dir, data_dir, request_log=request_log)
    if hasattr(operation, "pending"):
        return warehouse.serve(operation, **options)
    return warehouse.run(operation.__name__, operation, **options)


def record_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Record the requested sales, each with its mortgage and audit row, and close the listings."""
    return _run_and_publish(spark, data_dir, sales.record_sales, **options).outcomes


def record_financed_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Record the requested sales with standard financing, applying each sale atomically."""
    return _run_and_publish(
        spark, data_dir, sales.record_financed_sales, **options
    ).outcomes


def commit_sale_batches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Commit each batch of sale requests atomically, and summarize the writes per batch."""
    step = _run_and_publish(spark, data_dir, sales.commit_sale_batches, **options)
    return sales.build_batch_summary(step.db, step.outcomes)


def audit_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append an audit row for every existing sale, and return the audit trail."""
    return _run_and_publish(spark, data_dir, audit.audit_sales, **options).db[
        AUDIT.name
    ]


def onboard_properties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Insert the requested homes, each with a validated agent, neighborhood and initial listing."""
    return _run_and_publish(
        spark, data_dir, homes.onboard_properties, **options
    ).outcomes


def discount_price_band(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Discount the homes in one neighborhood's price band, and return all old and new prices."""
    step = _run_and_publish(spark, data_dir, homes.discount_price_band, **options)
    return homes.build_promotion_price_report(step.db, step.outcomes)


def parse_property_csv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the property feed's raw CSV records, rejecting malformed ones."""
    return _run_and_publish(
        spark, data_dir, feed.parse_property_csv, **options
    ).outcomes


def merge_property_feed(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the feed into the homes table, and return the table with each row's merge outcome."""
    step = _run_and_publish(spark, data_dir, feed.merge_property_feed, **options)
    return feed.build_merge_report(step.db, step.outcomes)


def add_neighborhoods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Insert the requested neighborhoods using the IDs supplied in the requests."""
    return _run_and_publish(
        spark, data_dir, neighborhoods.add_neighborhoods, **options
    ).outcomes


def backfill_neighborhoods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill each home's neighborhood from its address, and return the updated homes."""
    return _run_and_publish(
        spark, data_dir, neighborhoods.backfill_neighborhoods, **options
    ).outcomes


def enforce_one_active_listing(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Upsert the requested listings, rejecting a second available listing for any home."""
    return _run_and_publish(
        spark, data_dir, listing_guard.enforce_one_active_listing, **options
    ).outcomes


def move_listings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert listings that may move between homes, allowing one available listing per home."""
    return _run_and_publish(
        spark, data_dir, listing_moves.move_listings, **options
    ).outcomes


def purge_stale_listings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Delete old sold listings, and return the remaining listings."""
    return _run_and_publish(
        spark, data_dir, listings.purge_stale_listings, **options
    ).db["listings"]


def close_sold_listings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Close available listings whose home has been sold since it was listed."""
    return _run_and_publish(
        spark, data_dir, listings.close_sold_listings, **options
    ).outcomes


def relist_unlisted_properties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Stage the off-market homes in a session-scoped table, and relist them."""
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "relist"), data_dir
    )
    staged = listings.stage_unlisted_homes(warehouse.database())
    step = warehouse.run(
        "relist_properties", listings.relist_properties, homes=staged, **options
    )
    return listings.build_relisting_summary(step.db, step.outcomes)


def reassign_agents(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reassign departing agents' homes to their replacements, and delete the departing agents."""
    return _run_and_publish(spark, data_dir, agents.reassign_agents, **options).outcomes


@frees_scratch
def agent_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each home's final agent after the requested reassignments. Writes nothing."""
    return agents.resolve_agent_reassignments(open_database(spark, data_dir))


def assign_missing_ids(
    spark: SparkSession, data_dir: str, table: str = "sellers", **options
) -> DataFrame:
    """Generate IDs for rows that lack one, and return the updated table."""
    step = _run_and_publish(
        spark, data_dir, rows.assign_missing_ids, table=table, **options
    )
    return flag_present(step.db[table], step.outcomes, "assigned")


def register_sellers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Keep the valid rows of the manually maintained seller file, and report rejection reasons."""
    return _run_and_publish(
        spark, data_dir, row_by_row.register_sellers, **options
    ).outcomes


def update_parent_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Move parent table keys to a new ID range, skipping rows that are still referenced."""
    return _run_and_publish(
        spark, data_dir, keys.update_parent_keys, **options
    ).outcomes


def merge_duplicate_buyers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate buyers by email, reassigning their records to the oldest account."""
    return _run_and_publish(
        spark, data_dir, buyers.merge_duplicate_buyers, **options
    ).outcomes


def delete_properties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Delete the requested homes, cascading to dependent rows."""
    return _run_and_publish(
        spark, data_dir, deletes.delete_properties, **options
    ).outcomes


def delete_buyers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Delete the requested buyers, cascading to dependent rows."""
    return _run_and_publish(spark, data_dir, deletes.delete_buyers, **options).outcomes


def delete_neighborhoods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Delete the requested neighborhoods and their schools; null out home and buyer references."""
    return _run_and_publish(
        spark, data_dir, deletes.delete_neighborhoods, **options
    ).outcomes


def replay_change_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Replay the full request log in order across all kinds, and return each request's outcome."""
    return _run_and_publish(spark, data_dir, log.replay_change_log, **options).outcomes

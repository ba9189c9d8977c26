"""Streaming jobs that replay stored tables, for backfilling state or validating the queries.

Each job streams its input into the warehouse at ``out_dir``, in about ``batches`` micro-batches of
at most ``max_batch_bytes``, and returns the result once all input is processed. Rerunning with the
same ``out_dir`` resumes the stream and picks up files added to the input directories. For live
input, start the queries in ``hearthlake.streaming`` on your own streaming source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlake.database import Database
from hearthlake.schema import AUDIT
from hearthlake.session import temporary_settings
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.streaming import changes, dashboards, listing_guard
from hearthlake.streaming.feeds import (
    MAX_BATCH_BYTES,
    replay_table,
    estimate_state_partitions,
)
from hearthlake.streaming.runner import create_stream_warehouse

_SALES_TABLES = ["sale_transactions"]
_REQUEST_TABLES = ["change_requests"]


def _process_stream_backlog(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    tables: Sequence[str],
    out_dir: str | None = None,
    batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Database:
    warehouse = create_stream_warehouse(
        spark, resolve_output_folder(spark, out_dir, "stream"), data_dir
    )
    source_db = warehouse.starting_point()
    streams = [
        replay_table(warehouse, table, batches, max_batch_bytes) for table in tables
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            estimate_state_partitions(source_db, tables)
        )
    }
    with temporary_settings(spark, shuffle_conf):
        query = start(*streams, warehouse)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.database()


def stream_audit_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Audit every sale exactly once as it arrives, and return the audit trail."""
    return _process_stream_backlog(
        spark, data_dir, changes.start_sale_audit, _SALES_TABLES, **options
    )[AUDIT.name]


def stream_record_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Process incoming sale requests and return the recorded sales."""
    db = _process_stream_backlog(
        spark, data_dir, changes.start_sale_recording, _REQUEST_TABLES, **options
    )
    return changes.get_recorded_sales(db)


def stream_onboard_properties(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Create homes and listings from incoming requests, and return the onboarded homes."""
    db = _process_stream_backlog(
        spark, data_dir, changes.start_onboarding, _REQUEST_TABLES, **options
    )
    return changes.get_onboarded_homes(db)


def stream_listing_guard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert incoming listings under the one-active-listing constraint, and return all listings."""
    db = _process_stream_backlog(
        spark, data_dir, listing_guard.start_listing_guard, _REQUEST_TABLES, **options
    )
    return listing_guard.get_listings_with_last_seq(db)


def stream_monthly_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Incrementally update the monthly sales report, including late-arriving sales."""
    db = _process_stream_backlog(
        spark, data_dir, dashboards.start_monthly_sales, _SALES_TABLES, **options
    )
    return db[dashboards.MONTHLY_SALES]


def stream_favorite_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Incrementally update each home's favorite count from a stream with duplicate rows."""
    db = _process_stream_backlog(
        spark, data_dir, dashboards.start_favorite_counts, ["favorites"], **options
    )
    return db[dashboards.FAVORITE_COUNTS]


def stream_open_leads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Incrementally update the open leads from the inspection and sales streams."""
    tables = ["inspections", *_SALES_TABLES]
    db = _process_stream_backlog(
        spark, data_dir, dashboards.start_open_leads, tables, **options
    )
    return db[dashboards.OPEN_LEADS]


def stream_request_volume(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate request counts and amounts by hour and request type."""
    db = _process_stream_backlog(
        spark, data_dir, dashboards.start_request_volume, _REQUEST_TABLES, **options
    )
    return db[dashboards.REQUEST_VOLUME]

"""Streaming jobs that write changes to the base tables."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.changes.audit import log_sales
from hearthlake.changes.homes import onboard_properties
from hearthlake.changes.sales import close_listings, process_sale_requests
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Upsert
from hearthlake.functions.logic import or_zero
from hearthlake.operators.joins import join_to_one
from hearthlake.reports.summaries import listings_by_home
from hearthlake.request_log import (
    ADD_PROPERTY,
    SALE,
    deduplicate_requests,
    is_successful,
)
from hearthlake.schema import AUDIT
from hearthlake.sources.warehouse import Warehouse
from hearthlake.streaming.runner import publish_batches

# These tables map each accepted request to the IDs of the rows it inserted.
RECORDED_SALES = "recorded_sales"
ONBOARDED_HOMES = "onboarded_homes"


def start_sale_audit(
    sales: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Append an audit row for each incoming sale, with its micro-batch's processing time."""

    def audit_batch(db: Database, batch: DataFrame) -> Change:
        return log_sales(db, batch, F.lit(datetime.now(UTC)))

    return publish_batches(sales, warehouse, audit_batch, trigger=trigger)


def start_sale_recording(
    requests: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Deduplicate ``sale`` requests and record each with its mortgage, listings and audit row."""
    plan = partial(
        _process_request_batch, _record_sales, RECORDED_SALES, ["transaction_id"]
    )
    return publish_batches(
        deduplicate_requests(requests, SALE), warehouse, plan, trigger=trigger
    )


def start_onboarding(
    requests: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Deduplicate ``add_property`` requests and insert a home and a listing for each."""
    plan = partial(
        _process_request_batch,
        onboard_properties,
        ONBOARDED_HOMES,
        ["property_id", "listing_id"],
    )
    deduplicated_df = deduplicate_requests(requests, ADD_PROPERTY)
    return publish_batches(deduplicated_df, warehouse, plan, trigger=trigger)


@request_handler(SALE)
def _record_sales(db: Database) -> Change:
    """Process sale requests, upserting closed listings as a patch to avoid rewriting files."""
    change = process_sale_requests(db, SALE, skip_taken_ids=True)
    closed_listings_df = close_listings(db, change.outcomes).touched(db["listings"])
    return replace(
        change, upserted={"listings": Upsert(closed_listings_df, ["listing_id"])}
    )


def _process_request_batch(
    job: Callable[[Database], Change],
    receipts: str,
    ids: list[str],
    db: Database,
    batch: DataFrame,
) -> Change:
    """Run a batch job on one micro-batch of requests and append the new IDs to ``receipts``."""
    change = job(db.with_tables(change_requests=batch))
    accepted_df = change.outcomes.filter(is_successful()).select("request_seq", *ids)
    return replace(
        change, inserted={**change.inserted, receipts: accepted_df}, outcomes=None
    )


def get_recorded_sales(db: Database) -> DataFrame:
    """Join each request recorded by the stream to its sale, mortgage, listing and audit data."""
    mortgages_df = db["mortgages"].selectExpr(
        "mortgage_id AS transaction_id", "loan_amount", "interest_rate", "term_years"
    )
    audit_by_sale = db[AUDIT.name].groupBy(F.col("tx_id").alias("transaction_id"))
    sales_df = (
        db[RECORDED_SALES]
        .join(db["sale_transactions"], "transaction_id")
        .join(mortgages_df, "transaction_id")
        .join(
            audit_by_sale.agg(F.count("*").alias("audit_rows")),
            "transaction_id",
            "left",
        )
    )
    sold_counts_df = listings_by_home(db).selectExpr(
        "property_id", "sold_cnt AS sold_listings"
    )
    return join_to_one(
        sales_df, sold_counts_df, "property_id", skewed_like=db["sale_transactions"]
    ).select(
        "request_seq",
        *db["sale_transactions"].columns,
        *mortgages_df.columns[1:],
        or_zero("sold_listings"),
        or_zero("audit_rows"),
    )


def get_onboarded_homes(db: Database) -> DataFrame:
    """Join each request accepted by the stream to its current home and listing data."""
    return (
        db[ONBOARDED_HOMES]
        .join(db["homes"], "property_id")
        .join(db["listings"].drop("property_id"), "listing_id")
        .select(
            "request_seq",
            "property_id",
            "listing_id",
            "address",
            "agent_id",
            "neighborhood_id",
            "listing_date",
            "status",
        )
    )

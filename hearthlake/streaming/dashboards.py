"""Streaming jobs that maintain report tables. Spark's state store holds the running aggregates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.database import DELETED, Change, Database, Upsert
from hearthlake.functions.clock import utc_hour
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.reports.sales import cast_amounts_to_double, monthly_totals, with_growth
from hearthlake.sources.warehouse import Warehouse
from hearthlake.streaming.runner import publish_batches

MONTHLY_SALES = "monthly_sales"
FAVORITE_COUNTS = "favorite_counts"
OPEN_LEADS = "open_leads"
REQUEST_VOLUME = "request_volume"


def start_monthly_sales(
    sales: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Maintain ``monthly_sales``. It has only one row per month, so each batch overwrites it."""

    def overwrite_report(_: Database, totals_df: DataFrame) -> Change:
        return Change(
            replaced={MONTHLY_SALES: cast_amounts_to_double(with_growth(totals_df))}
        )

    return publish_batches(
        monthly_totals(sales), warehouse, overwrite_report, "complete", trigger
    )


def start_favorite_counts(
    favorites: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Maintain ``favorite_counts``: the number of distinct buyers who saved each home."""
    deduplicated_df = favorites.dropna().dropDuplicates(["buyer_id", "property_id"])
    counts_df = deduplicated_df.groupBy("property_id").agg(
        F.count("*").alias("favorite_cnt")
    )

    def upsert_batch(db: Database, batch_df: DataFrame) -> Change:
        addresses_df = db["homes"].select("property_id", "address")
        updates_df = join_to_one(
            batch_df, addresses_df, "property_id", "inner", unique=True
        )
        updates_df = updates_df.select("property_id", "address", "favorite_cnt")
        return Change(upserted={FAVORITE_COUNTS: Upsert(updates_df, ["property_id"])})

    return publish_batches(counts_df, warehouse, upsert_batch, "update", trigger)


def start_open_leads(
    inspections: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Maintain ``open_leads``: buyers who have had an inspection but never made a purchase."""
    inspections_df = inspections.select("buyer_id", "inspection_id", "inspection_date")
    purchases_df = sales.select("buyer_id", "transaction_id")
    activity_df = (
        union_all([inspections_df.dropDuplicates(["inspection_id"]), purchases_df])
        .filter(F.col("buyer_id").isNotNull())
        .groupBy("buyer_id")
        .agg(
            F.count("inspection_id").alias("inspection_cnt"),
            F.max("inspection_date").alias("last_inspection"),
            (F.count("transaction_id") > 0).alias(DELETED),
        )
    )

    def upsert_batch(db: Database, batch_df: DataFrame) -> Change:
        updates_df = join_to_one(
            batch_df, db["buyers"].select("buyer_id", "name"), "buyer_id", "inner"
        )
        updates_df = updates_df.select(
            "buyer_id", "name", "inspection_cnt", "last_inspection", DELETED
        )
        return Change(upserted={OPEN_LEADS: Upsert(updates_df, ["buyer_id"])})

    return publish_batches(activity_df, warehouse, upsert_batch, "update", trigger)


def start_request_volume(
    requests: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Maintain ``request_volume``: request counts and total amounts per UTC hour and kind."""
    volume_df = (
        requests.select("request_seq", "requested_at", "kind", "amount")
        .dropDuplicates(["request_seq"])
        .groupBy(utc_hour("requested_at").alias("hour_start"), "kind")
        .agg(
            F.count("*").alias("request_cnt"),
            F.sum("amount").alias("total_amount"),
            F.min("request_seq").alias("first_seq"),
            F.max("request_seq").alias("last_seq"),
        )
    )

    def upsert_batch(_: Database, batch_df: DataFrame) -> Change:
        return Change(
            upserted={REQUEST_VOLUME: Upsert(batch_df, ["hour_start", "kind"])}
        )

    return publish_batches(volume_df, warehouse, upsert_batch, "update", trigger)

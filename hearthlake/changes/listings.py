"""Maintenance operations for the listings table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.deletes import delete_where
from hearthlake.changes.rows import insert_select
from hearthlake.database import Change, Database, Upsert
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.functions.logic import is_available
from hearthlake.operators.as_of import find_events_as_of
from hearthlake.operators.joins import join_to_one
from hearthlake.reports.homes import unlisted_properties
from hearthlake.reports.summaries import active_listings_by_home
from hearthlake.schema import AVAILABLE, SOLD
from hearthlake.sources.scratch import materialize
from hearthlake.sources.sinks import stage_result

UNLISTED_HOMES = "unlisted_homes"
STALE_AFTER_MONTHS = 18


def is_stale(as_of: date = EXPORT_DATE, months: int = STALE_AFTER_MONTHS) -> Column:
    """Return whether a listing is sold and was listed more than ``months`` before ``as_of``."""
    cutoff = F.add_months(F.lit(as_of), -months)
    return (F.col("status") == SOLD) & (F.col("listing_date") < cutoff)


def purge_stale_listings(
    db: Database, as_of: date = EXPORT_DATE, months: int = STALE_AFTER_MONTHS
) -> Change:
    """Delete sold listings that were listed more than ``months`` before ``as_of``."""
    return delete_where(db, "listings", is_stale(as_of, months))


def close_sold_listings(db: Database, as_of: date = EXPORT_DATE) -> Change:
    """Mark available listings as sold if the home sold between the listing date and ``as_of``.

    The outcomes are the updated listings with ``sold_on``, the date of the first such sale.
    """
    listings = db["listings"]
    active_listings = listings.filter(is_available()).withColumn(
        "day", F.col("listing_date")
    )
    sales = db["sale_transactions"].withColumnRenamed("sale_date", "day")
    next_sales = find_events_as_of(
        active_listings,
        sales.filter(F.col("day") <= as_of),
        "property_id",
        F.col("day"),
        forward=True,
    )
    closed_listings = materialize(
        join_to_one(
            active_listings, next_sales.dropna(), ["property_id", "day"], "inner"
        )
        .select(*listings.columns, F.col("event").alias("sold_on"))
        .withColumn("status", F.lit(SOLD))
    )
    return Change(
        upserted={"listings": Upsert(closed_listings.drop("sold_on"), ["listing_id"])},
        outcomes=closed_listings,
        affected=closed_listings,
        screened=True,
    )


def stage_unlisted_homes(db: Database) -> DataFrame:
    """Stage off-market homes in the session table ``unlisted_homes``."""
    return stage_result(unlisted_properties(db).select("property_id"), UNLISTED_HOMES)


def relist_properties(
    db: Database, homes: DataFrame, as_of: date = EXPORT_DATE
) -> Change:
    """Insert an available listing dated ``as_of`` for each of the given off-market homes."""
    new_listings = homes.select(
        "property_id",
        F.lit(as_of).alias("listing_date"),
        F.lit(AVAILABLE).alias("status"),
    )
    change = insert_select(db, "listings", new_listings)
    return replace(change, outcomes=change.affected)


def build_relisting_summary(db: Database, new_listings: DataFrame) -> DataFrame:
    """Return each new listing with its home's current count of available listings."""
    return new_listings.join(active_listings_by_home(db), "property_id").select(
        "property_id", "listing_id", "listing_date", "status", "active_cnt"
    )

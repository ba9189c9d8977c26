"""Per-key aggregates shared by several reports.

Each has one row per key and is partially aggregated before its shuffle, so skewed keys (such as a
home with a third of all listings, or a buyer with a third of all sales) add no extra join cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import is_available
from hearthlake.functions.money import to_decimal_amount
from hearthlake.operators.frames import distinct_keys
from hearthlake.schema import AVAILABLE, SOLD


def available_listings(db: Database) -> DataFrame:
    return db.between("listings", "status", AVAILABLE, AVAILABLE)


def on_market(db: Database) -> DataFrame:
    """Return each distinct ``property_id`` that has an available listing."""
    return distinct_keys(available_listings(db), "property_id")


def active_listings_by_home(db: Database) -> DataFrame:
    """Return ``active_cnt`` for each property that has an available listing."""
    return (
        available_listings(db)
        .groupBy("property_id")
        .agg(F.count("*").alias("active_cnt"))
    )


def listings_by_home(db: Database) -> DataFrame:
    """Return total, active and sold listing counts for each property that has been listed."""
    return (
        db["listings"]
        .groupBy("property_id")
        .agg(
            F.count("*").alias("listing_cnt"),
            F.count_if(is_available()).alias("active_cnt"),
            F.count_if(F.col("status") == SOLD).alias("sold_cnt"),
        )
    )


def sales_by_home(db: Database) -> DataFrame:
    """Return sale counts, totals and the latest sale date for each property that has been sold."""
    return (
        db["sale_transactions"]
        .groupBy("property_id")
        .agg(
            F.count("*").alias("sale_cnt"),
            F.count("amount").alias("amount_cnt"),
            F.sum("amount").alias("amount_sum"),
            F.sum(to_decimal_amount("amount")).alias("exact_amount_sum"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )


def prices_by_neighborhood(db: Database) -> DataFrame:
    """Return the home count and exact price total for each neighborhood that has homes."""
    return (
        db["homes"]
        .filter(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(
            F.count("*").alias("home_cnt"),
            F.count("price").alias("price_cnt"),
            F.sum(to_decimal_amount("price")).alias("price_sum"),
        )
    )


def saved_pairs(db: Database) -> DataFrame:
    """Return the distinct buyer-property pairs in ``favorites``, excluding null keys."""
    keys_not_null = F.col("buyer_id").isNotNull() & F.col("property_id").isNotNull()
    return db["favorites"].filter(keys_not_null).distinct()

"""Reports on sales over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.functions.logic import is_true
from hearthlake.functions.money import to_decimal_amount, percent_change
from hearthlake.operators.as_of import find_events_as_of
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import rank_descending
from hearthlake.reports import summaries
from hearthlake.request_log import FINANCED_SALE, SALE

LARGE_SALE_THRESHOLD = 400_000


def monthly_sales_growth(db: Database) -> DataFrame:
    """Compute monthly revenue and its growth over the previous month that had sales.

    Sales with a null date are grouped into a separate final row.
    """
    growth = with_growth(monthly_totals(db["sale_transactions"]))
    return (
        cast_amounts_to_double(growth)
        .drop("sale_cnt")
        .orderBy(F.asc_nulls_last("month"))
    )


def neighborhood_sales_growth(db: Database) -> DataFrame:
    """Compute monthly revenue and growth per neighborhood, ranked by revenue within each month."""
    valid_sales = db["sale_transactions"].dropna(subset=["sale_date", "amount"])
    home_neighborhoods = db["homes"].select("property_id", "neighborhood_id").dropna()
    totals = (
        monthly_totals(valid_sales, "property_id")
        .join(home_neighborhoods, "property_id")
        .groupBy("neighborhood_id", "month")
        .agg(
            F.sum("sale_cnt").alias("sale_cnt"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    ranked = rank_descending(
        with_growth(totals, "neighborhood_id"),
        "total_sales",
        "month_rank",
        identity="neighborhood_id",
        within=["month"],
    )
    return cast_amounts_to_double(ranked)


def monthly_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the sale count and exact total per month. ``sales`` may be a streaming DataFrame."""
    return sales.groupBy(*group_cols, F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("sale_cnt"),
        F.sum(to_decimal_amount("amount")).alias("total_sales"),
    )


def with_growth(totals: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``prev_month`` and ``pct_change``. Window partitions stay small, at one row per month."""
    month_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("month")
    )
    return totals.withColumn(
        "prev_month", F.lag("total_sales").over(month_window)
    ).withColumn(
        "pct_change", percent_change(F.col("total_sales"), F.col("prev_month"))
    )


def cast_amounts_to_double(growth: DataFrame) -> DataFrame:
    """Cast a growth report's decimal totals to double, the storage type for amounts."""
    return growth.withColumns(
        {c: F.col(c).cast("double") for c in ("total_sales", "prev_month")}
    )


def recent_large_sales(
    db: Database,
    as_of: date = EXPORT_DATE,
    days: int = 30,
    min_amount: float = LARGE_SALE_THRESHOLD,
) -> DataFrame:
    """Return sales above ``min_amount`` from ``days`` before ``as_of`` onwards, newest first."""
    return (
        db.between("sale_transactions", "sale_date", as_of - timedelta(days=days))
        .filter(F.col("amount") > min_amount)
        .select("transaction_id", "buyer_id", "amount", "sale_date")
        .orderBy(F.desc("sale_date"), "transaction_id")
    )


def days_on_market(db: Database) -> DataFrame:
    """Match each sale to its listing and compute days on market and the sale-to-ask ratio.

    Uses the home's latest listing on or before the sale date, breaking ties by lowest id.
    """
    sales = db["sale_transactions"].select(
        "transaction_id", "property_id", "amount", F.col("sale_date").alias("day")
    )
    listings = db["listings"].withColumnRenamed("listing_date", "day")
    latest_listings = find_events_as_of(
        sales, listings, "property_id", F.struct("listing_id", "day")
    )
    priced_listings = latest_listings.join(db["homes"], "property_id", "left")
    # A struct key is null-safe, so an undated sale gets its asking price despite having no listing.
    join_key = F.struct("property_id", "day").alias("key")
    enriched_sales = join_to_one(
        sales.select("*", join_key),
        priced_listings.select(join_key, "event", "price"),
        "key",
    )
    return enriched_sales.select(
        "transaction_id",
        "event.listing_id",
        F.datediff("day", "event.day").alias("days_on_market"),
        F.try_divide("amount", "price").alias("sale_to_ask"),
    )


def duplicate_sales(db: Database, days: int = 7) -> DataFrame:
    """Return suspected duplicate sales, which inflate revenue, with the id of each original.

    The original is the first sale of the same home to the same buyer on that date or in the
    preceding ``days``. Amounts need not match, since a second entry often corrects the first.
    """
    sale_keys = ["buyer_id", "property_id", "sale_date"]
    sales = db["sale_transactions"].dropna(subset=sale_keys)
    date_window = Window.partitionBy("buyer_id", "property_id").orderBy(
        F.unix_date("sale_date")
    )
    first_sale = F.min(F.struct("sale_date", "first_id")).over(
        date_window.rangeBetween(-days, 0)
    )
    originals = (
        sales.groupBy(*sale_keys)
        .agg(F.min("transaction_id").alias("first_id"))
        .select(*sale_keys, first_sale["first_id"].alias("original_id"))
    )
    return (
        join_to_one(sales, originals, sale_keys, "inner")
        .filter(F.col("transaction_id") != F.col("original_id"))
        .select(
            "transaction_id",
            "original_id",
            "buyer_id",
            "property_id",
            "amount",
            "sale_date",
        )
    )


def sale_request_warnings(db: Database) -> DataFrame:
    """Flag issues to review on each sale request, since recording a sale does not check for them.

    A request has no warnings if the home is on the market, has never been sold, is priced within
    the buyer's budget, and does not appear in an earlier request.
    """
    requests = db.requests(SALE, FINANCED_SALE).select(
        "request_seq", "buyer_id", "property_id"
    )
    homes = requests.groupBy("property_id").agg(F.min("request_seq").alias("first_seq"))
    homes = homes.join(
        db["homes"].select("property_id", "price"), "property_id", "left"
    )
    for metrics in (summaries.active_listings_by_home(db), summaries.sales_by_home(db)):
        homes = homes.join(metrics, "property_id", "left")
    budgets = db["buyers"].select("buyer_id", "budget")
    enriched_requests = join_to_one(requests, homes, "property_id")
    return join_to_one(
        enriched_requests, budgets, "buyer_id", skewed_like=requests
    ).select(
        *requests.columns,
        F.col("active_cnt").isNull().alias("off_market"),
        F.col("sale_cnt").isNotNull().alias("sold_before"),
        is_true(F.col("price") > F.col("budget")).alias("over_budget"),
        is_true(F.col("first_seq") < F.col("request_seq")).alias("requested_before"),
    )

"""Reports on buyers: sales leads, home recommendations and competing buyer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import is_available
from hearthlake.functions.money import to_decimal_amount, compare_to_mean
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.graphs import connected_components
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import (
    max_before,
    with_running_aggregates,
    sum_before,
)
from hearthlake.operators.positions import first_free_positions
from hearthlake.reports import summaries
from hearthlake.sources.scratch import materialize


def high_budget_buyers(db: Database) -> DataFrame:
    """Return buyers whose budget is strictly above the mean asking price of all homes."""
    totals = F.struct(
        F.sum(to_decimal_amount("price")).alias("sum"), F.count("price").alias("count")
    )
    price_stats = db["homes"].agg(totals).scalar()
    is_above_mean = (
        compare_to_mean("budget", price_stats["sum"], price_stats["count"]) > 0
    )
    return db["buyers"].filter(is_above_mean).select("buyer_id", "name", "budget")


def open_leads(db: Database) -> DataFrame:
    """Return buyers who have inspected a home but have not bought any."""
    return _get_open_leads(db).select("buyer_id", "name")


def _get_open_leads(db: Database) -> DataFrame:
    visitor_ids = distinct_keys(db["inspections"], "buyer_id")
    purchaser_ids = distinct_keys(db["sale_transactions"], "buyer_id")
    visitors = db["buyers"].join(visitor_ids, "buyer_id", "left_semi")
    return visitors.join(purchaser_ids, "buyer_id", "left_anti")


def _get_unsold_listed_homes(db: Database) -> DataFrame:
    """Return one row per priced home that is on the market and has never been sold."""
    listings = (
        db["listings"]
        .filter(is_available())
        .groupBy("property_id")
        .agg(F.count("*").alias("listing_cnt"), F.min("listing_id").alias("listing_id"))
    )
    sold_ids = distinct_keys(db["sale_transactions"], "property_id")
    priced_homes = db["homes"].filter(F.col("price").isNotNull())
    return priced_homes.join(listings, "property_id").join(
        sold_ids, "property_id", "left_anti"
    )


def affordable_listings(db: Database, buyer_id: int | None = None) -> DataFrame:
    """Return each buyer's count of affordable listings and the most expensive one.

    Only active listings of never-sold homes qualify. Homes and buyers are sorted together by
    amount, so every home a buyer can afford precedes that buyer. A single running total then
    replaces a cross join of buyers and listings.

    Args:
        buyer_id: Report only this buyer, which avoids the sort.
    """
    offers = _get_unsold_listed_homes(db).select(
        F.col("price").alias("amount"),
        "listing_cnt",
        F.struct("price", "listing_id", "property_id").alias("offer"),
    )
    buyers = db["buyers"].select(F.col("budget").alias("amount"), "buyer_id").dropna()
    if buyer_id is None:
        matched = with_running_aggregates(
            union_all([offers, buyers]),
            ["amount", F.asc_nulls_first("buyer_id"), "offer.listing_id"],
            match_cnt=sum_before(F.col("listing_cnt")),
            best=max_before(F.col("offer")),
        )
    else:
        budget = (
            buyers.filter(F.col("buyer_id") == buyer_id).agg(F.max("amount")).first()[0]
        )
        matched = offers.filter(F.col("amount") <= budget).agg(
            F.lit(buyer_id).cast("bigint").alias("buyer_id"),
            F.lit(budget).cast("double").alias("amount"),
            F.sum("listing_cnt").alias("match_cnt"),
            F.max("offer").alias("best"),
        )
    return matched.filter(
        F.col("buyer_id").isNotNull() & (F.col("match_cnt") > 0)
    ).select(
        "buyer_id",
        F.col("amount").alias("budget"),
        "match_cnt",
        "best.listing_id",
        "best.property_id",
        "best.price",
    )


def lead_shortlists(db: Database, n: int = 3) -> DataFrame:
    """Return each open lead's top ``n`` affordable homes by price in their preferred neighborhood.

    A home must be on the market, never sold, and not yet inspected by the lead. Homes are indexed
    by neighborhood and descending price, and each lead is joined to the first uninspected
    positions within their budget. This avoids joining leads to every home in a neighborhood.
    """
    interleaved = _interleave_offers_and_leads(db)
    offers = interleaved.filter(F.col("buyer_id").isNull()).select(
        "position", "neighborhood_id", "property_id", F.col("amount").alias("price")
    )
    leads = interleaved.filter(F.col("buyer_id").isNotNull()).select(
        "position", "neighborhood_id", "buyer_id", F.col("amount").alias("budget")
    )
    visits = db["inspections"].select("buyer_id", "property_id")
    inspected = join_to_one(
        visits.distinct(), offers, "property_id", "inner", skewed_like=visits
    )
    candidates = first_free_positions(leads, inspected, "buyer_id", n, "pick_no")
    return join_to_one(
        candidates, offers, ["neighborhood_id", "position"], "inner"
    ).select("buyer_id", "pick_no", "property_id", "price", "budget")


def _interleave_offers_and_leads(db: Database) -> DataFrame:
    """Sort offers and leads together and add ``position``, the number of preceding offers."""
    offers = _get_unsold_listed_homes(db).select(
        "neighborhood_id", F.col("price").alias("amount"), "property_id"
    )
    leads = _get_open_leads(db).select(
        F.col("preferred_neighborhood_id").alias("neighborhood_id"),
        F.col("budget").alias("amount"),
        "buyer_id",
    )
    interleaved = with_running_aggregates(
        union_all([offers.dropna(), leads.dropna()]),
        [
            "neighborhood_id",
            F.desc("amount"),
            F.asc_nulls_first("property_id"),
            "buyer_id",
        ],
        position=sum_before(F.col("property_id").isNotNull().cast("bigint")),
    )
    return materialize(interleaved)


def competing_buyer_groups(db: Database) -> DataFrame:
    """Group buyers into connected components, linking those who inspected the same listed home.

    Each visitor gets an edge only to the home's visitor with the lowest ``buyer_id``. This yields
    the same components as connecting all pairs, with only one edge per visit.
    """
    visits = db["inspections"].select("buyer_id", "property_id").dropna()
    min_visitors = (
        visits.groupBy("property_id")
        .agg(F.min("buyer_id").alias("lowest_visitor"))
        .join(summaries.on_market(db), "property_id", "left_semi")
    )
    edges = materialize(
        join_to_one(
            visits.distinct(), min_visitors, "property_id", "inner", skewed_like=visits
        )
    )
    components = connected_components(
        edges.select(F.col("buyer_id").alias("a"), F.col("lowest_visitor").alias("b"))
    )
    members = (
        edges.groupBy("buyer_id")
        .agg(
            F.count_if(F.col("buyer_id") == F.col("lowest_visitor")).alias("homes_led")
        )
        .join(components.withColumnRenamed("node", "buyer_id"), "buyer_id", "left")
        .select(
            "buyer_id", F.coalesce("root", "buyer_id").alias("group_id"), "homes_led"
        )
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("buyer_cnt"), F.sum("homes_led").alias("home_cnt")
    )
    members_with_counts = join_to_one(members, group_counts, "group_id", "inner")
    return members_with_counts.select("buyer_id", "group_id", "buyer_cnt", "home_cnt")

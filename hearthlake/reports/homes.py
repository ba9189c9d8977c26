"""Reports on homes: prices, popularity and inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.functions.money import compare_to_mean
from hearthlake.operators.frames import distinct_keys, is_broadcastable, union_all
from hearthlake.operators.joins import SkewProfile, join_to_one
from hearthlake.operators.ordering import top_n_per_group, number_rows
from hearthlake.reports import summaries
from hearthlake.request_log import ADD_PROPERTY, FINANCED_SALE, SALE, filter_by_kind

FAMILY_BEDROOMS = 3
GOOD_SCHOOL_RATING = 8


def top_family_homes(
    db: Database,
    min_rating: int = GOOD_SCHOOL_RATING,
    min_bedrooms: int = FAMILY_BEDROOMS,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` most expensive family-sized homes that have good schools and an agent."""
    family_homes = db["homes"].filter(F.col("bedrooms") >= min_bedrooms)
    return priciest_near_good_schools(db.with_tables(homes=family_homes), min_rating, n)


def priciest_near_good_schools(
    db: Database, min_rating: int = GOOD_SCHOOL_RATING, n: int = 10
) -> DataFrame:
    """Return the ``n`` most expensive homes with good schools and an agent, null prices first.

    If the joins would need a shuffle, the top 1% of homes by price is tried first. All homes are
    joined only if fewer than ``n`` of those qualify.
    """
    neighborhoods = (
        db["neighborhoods"]
        .filter(F.col("school_rating") >= min_rating)
        .select("neighborhood_id", F.col("name").alias("neighborhood"))
    )
    agents = db["agents"].select("agent_id", F.col("name").alias("agent"))
    homes = db["homes"].select(
        "property_id", "address", "price", "neighborhood_id", "agent_id"
    )
    price_desc = [F.desc_nulls_first("price"), "property_id"]

    def select_top_homes(candidates: DataFrame) -> DataFrame:
        skew = SkewProfile(candidates, "neighborhood_id", "agent_id")
        eligible = join_to_one(
            candidates, neighborhoods, "neighborhood_id", "inner", skewed_like=skew
        )
        return (
            join_to_one(eligible, agents, "agent_id", "inner", skewed_like=skew)
            .select("property_id", "address", "price", "neighborhood", "agent")
            .orderBy(*price_desc)
            .limit(n)
        )

    if not (is_broadcastable(neighborhoods) and is_broadcastable(agents)):
        cutoff = homes.agg(F.percentile_approx("price", 0.99, 1000)).first()[0]
        top_homes = select_top_homes(
            homes.filter(F.isnull("price") | (F.col("price") >= cutoff))
        )
        if len(arrow_table := top_homes.toArrow()) == n:
            return db.spark.createDataFrame(arrow_table, top_homes.schema)
    return select_top_homes(homes)


def undervalued_homes(db: Database) -> DataFrame:
    """Return homes priced strictly below their neighborhood mean, which includes their price."""
    homes = db["homes"].select("property_id", "address", "price", "neighborhood_id")
    enriched = join_to_one(
        homes, summaries.prices_by_neighborhood(db), "neighborhood_id", "inner"
    )
    is_below_mean = compare_to_mean("price", F.col("price_sum"), F.col("price_cnt")) < 0
    return enriched.filter(is_below_mean).select("property_id", "address", "price")


def priciest_per_neighborhood(db: Database) -> DataFrame:
    """Return the most expensive home per neighborhood, treating a null neighborhood as one group.

    Null prices rank highest, and ties are broken by lowest id.
    """
    homes = db["homes"].select("property_id", "neighborhood_id", "price")
    top_homes = top_n_per_group(
        homes, ["neighborhood_id"], [F.desc_nulls_first("price"), "property_id"]
    )
    return top_homes.orderBy(F.asc_nulls_last("neighborhood_id"))


def most_favorited(db: Database, n: int = 15) -> DataFrame:
    """Return the ``n`` homes favorited by the most distinct buyers."""
    return _favorite_counts(db).orderBy(F.desc("favorite_cnt"), "property_id").limit(n)


def favorite_ranking(db: Database) -> DataFrame:
    """Rank all homes by descending favorite count, breaking ties by lowest id."""
    order = [F.desc("favorite_cnt"), "property_id"]
    return number_rows(_favorite_counts(db), order, "favorite_rank")


def _favorite_counts(db: Database) -> DataFrame:
    favorites = summaries.saved_pairs(db)
    counts = favorites.groupBy("property_id").agg(F.count("*").alias("favorite_cnt"))
    homes = db["homes"].join(counts, "property_id", "left")
    return homes.select("property_id", "address", or_zero("favorite_cnt"))


def unlisted_properties(db: Database) -> DataFrame:
    """Return homes without an active listing, with their count of past listings."""
    homes = db.ids("homes").join(summaries.listings_by_home(db), "property_id", "left")
    is_off_market = F.col("active_cnt").isNull() | (F.col("active_cnt") == 0)
    return homes.filter(is_off_market).select("property_id", or_zero("listing_cnt"))


def active_listing_count(db: Database, property_id: int | None = None) -> DataFrame:
    """Count active listings per home, or only for ``property_id``, and flag counts above 1."""
    db = db.narrowed("property_id", property_id, "homes", "listings")
    return (
        db.ids("homes")
        .join(summaries.active_listings_by_home(db), "property_id", "left")
        .select("property_id", or_zero("active_cnt"))
        .withColumn("breaks_rule", F.col("active_cnt") > 1)
    )


def inventory_counts(db: Database) -> DataFrame:
    """Return a single row with the total home and listing counts."""
    listing_count = db["listings"].agg(F.count("*")).scalar()
    totals = db["homes"].agg(F.count("*").alias("total_properties"))
    return totals.withColumn("total_listings", listing_count)


def property_by_address(
    db: Database, addresses: DataFrame | None = None, address: str | None = None
) -> DataFrame:
    """Return all listings of homes whose address exactly matches one of the given addresses.

    Args:
        addresses: A DataFrame with an ``address`` column. Defaults to the requests to add a home.
        address: Look up this single address instead.
    """
    if addresses is None and address is None:
        addresses = filter_by_kind(db["change_requests"], ADD_PROPERTY)
    matched = homes = db.narrowed("address", address, "homes")["homes"].drop(
        "area_sqft", "agent_id"
    )
    if addresses is not None:
        matched = join_to_one(
            homes, distinct_keys(addresses, "address"), "address", "left_semi"
        )
    neighborhoods = db["neighborhoods"].select(
        "neighborhood_id", F.col("name").alias("neighborhood")
    )
    enriched = join_to_one(matched, neighborhoods, "neighborhood_id", skewed_like=homes)
    return join_to_one(db["listings"], enriched, "property_id", "inner").select(
        "listing_id",
        "address",
        "property_id",
        "price",
        "bedrooms",
        "bathrooms",
        "neighborhood",
        "status",
        "listing_date",
    )


def property_dossier(db: Database, properties: DataFrame | None = None) -> DataFrame:
    """Return the union of all sale, mortgage and listing records for the given properties.

    Args:
        properties: A DataFrame with a ``property_id`` column. Defaults to the sale requests.
    """
    if properties is None:
        properties = filter_by_kind(db["change_requests"], SALE, FINANCED_SALE)

    def select_records(
        table: str, record_type: str, key: str, *columns: Column | str
    ) -> DataFrame:
        label = F.lit(record_type).alias("record_type")
        return db[table].select(
            label, F.col(key).alias("record_id"), "property_id", *columns
        )

    sale_date, listing_date = (
        F.col(c).alias("record_date") for c in ("sale_date", "listing_date")
    )
    loan_amount = F.col("loan_amount").alias("amount")
    records = union_all(
        [
            select_records(
                "sale_transactions",
                "sale",
                "transaction_id",
                "buyer_id",
                "amount",
                sale_date,
            ),
            select_records(
                "mortgages", "mortgage", "mortgage_id", "buyer_id", loan_amount
            ),
            select_records("listings", "listing", "listing_id", listing_date, "status"),
        ]
    )
    property_ids = distinct_keys(properties, "property_id")
    return join_to_one(records, property_ids, "property_id", "left_semi").select(
        *records.columns
    )


def lookup(
    db: Database, table: str, condition: Column | str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the rows of a table that match a condition, e.g. to verify the effect of a change."""
    return db[table].filter(condition).select(*columns)

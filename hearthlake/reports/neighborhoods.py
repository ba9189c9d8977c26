"""Reports that compare neighborhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.functions.money import to_decimal_amount, mean_sort_key, rounded_ratio
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import number_rows, rank_descending
from hearthlake.reports import summaries
from hearthlake.schema import RATINGS


def expensive_neighborhoods(db: Database, min_avg: float = 500_000) -> DataFrame:
    """Return neighborhoods whose average home price exceeds ``min_avg``, most expensive first.

    Neighborhoods with the same name are grouped together. ``listing_cnt`` counts their homes.
    """
    price_sum = F.col("price_sum")
    price_count = F.col("price_cnt")
    return (
        db.per_key("neighborhood_id", _join_neighborhood_prices)
        .groupBy("name")
        .agg(
            F.sum("home_cnt").alias("listing_cnt"),
            F.sum(price_sum).alias("price_sum"),
            F.sum(price_count).alias("price_cnt"),
        )
        .filter(price_sum > to_decimal_amount(F.lit(min_avg)) * price_count)
        .select(
            "name",
            "listing_cnt",
            rounded_ratio(price_sum, price_count, 2).alias("avg_price"),
        )
        .orderBy(F.desc("avg_price"), "name")
    )


def neighborhood_price_rank(db: Database) -> DataFrame:
    """Rank neighborhoods that have homes by their unrounded mean asking price.

    Ties share a rank and leave a gap. Neighborhoods with only null prices rank first.
    """
    price_sum = F.col("price_sum")
    price_count = F.col("price_cnt")
    mean_prices = db.per_key("neighborhood_id", _join_neighborhood_prices).select(
        "neighborhood_id",
        "name",
        rounded_ratio(price_sum, price_count, 0).alias("avg_price"),
        mean_sort_key(price_sum, price_count).alias("mean"),
    )
    return rank_descending(
        mean_prices, "mean", "price_rank", identity="neighborhood_id"
    ).drop("mean")


def _join_neighborhood_prices(db: Database) -> DataFrame:
    return summaries.prices_by_neighborhood(db).join(
        db["neighborhoods"], "neighborhood_id"
    )


def neighborhood_scorecard(db: Database) -> DataFrame:
    """Compute supply, demand, price and school quality metrics for every neighborhood.

    ``median_price`` is the exact median for homes on the market. ``able_buyer_cnt`` counts buyers
    who prefer the neighborhood and can afford the cheapest of those homes.
    """
    homes = db["homes"].filter(F.col("neighborhood_id").isNotNull())
    available_homes = number_rows(
        homes.select("neighborhood_id", "price", "property_id").join(
            summaries.on_market(db), "property_id", "left_semi"
        ),
        ["neighborhood_id", F.asc_nulls_last("price"), "property_id"],
        "position",
    )
    supply = available_homes.groupBy("neighborhood_id").agg(
        F.count("*").alias("on_market_cnt"),
        F.count("price").alias("price_cnt"),
        F.min("price").alias("lowest_price"),
        F.min("position").alias("first_position"),
    )
    scorecard = db.ids("neighborhoods")
    for metrics in (
        homes.groupBy("neighborhood_id").agg(F.count("*").alias("home_cnt")),
        supply,
        _compute_median_prices(available_homes, supply),
        _aggregate_demand(db, supply),
        _aggregate_school_quality(db),
    ):
        scorecard = scorecard.join(metrics, "neighborhood_id", "left")
    return scorecard.select(
        "neighborhood_id",
        or_zero("home_cnt"),
        or_zero("on_market_cnt"),
        "median_price",
        or_zero("buyer_cnt"),
        or_zero("able_buyer_cnt"),
        or_zero("school_cnt"),
        "avg_school_rating",
    )


def _compute_median_prices(available_homes: DataFrame, supply: DataFrame) -> DataFrame:
    """Look up median prices by row number to avoid collecting a whole neighborhood in one task."""
    price_count = F.col("price_cnt")
    position_exprs = (
        F.col("first_position") + F.floor(n / 2) for n in (price_count - 1, price_count)
    )
    median_positions = supply.filter(price_count > 0).select(
        F.explode(F.array(*position_exprs)).alias("position")
    )
    return (
        available_homes.join(median_positions, "position", "left_semi")
        .groupBy("neighborhood_id")
        .agg(F.avg("price").alias("median_price"))
    )


def _aggregate_demand(db: Database, supply: DataFrame) -> DataFrame:
    preferred_neighborhood = F.col("preferred_neighborhood_id")
    buyers = db["buyers"].filter(preferred_neighborhood.isNotNull())
    buyers = buyers.select(preferred_neighborhood.alias("neighborhood_id"), "budget")
    return (
        join_to_one(
            buyers, supply.select("neighborhood_id", "lowest_price"), "neighborhood_id"
        )
        .groupBy("neighborhood_id")
        .agg(
            F.count("*").alias("buyer_cnt"),
            F.count_if(F.col("budget") >= F.col("lowest_price")).alias(
                "able_buyer_cnt"
            ),
        )
    )


def _aggregate_school_quality(db: Database) -> DataFrame:
    valid_rating = F.when(F.col("rating").isin(*RATINGS), F.col("rating"))
    return (
        db["schools"]
        .distinct()
        .groupBy("neighborhood_id")
        .agg(
            F.count("*").alias("school_cnt"),
            F.avg(valid_rating).alias("avg_school_rating"),
        )
    )


def buyer_funnel(db: Database) -> DataFrame:
    """Count the buyer-home pairs that reach each purchase funnel stage, per neighborhood.

    A pair has converted if the buyer bought the home on or after their first inspection of it.
    """
    pair_keys = ["buyer_id", "property_id"]
    true_lit = F.lit(True)
    events = union_all(
        [
            db["favorites"].select(*pair_keys, true_lit.alias("saved")),
            db["inspections"].select(
                *pair_keys, true_lit.alias("inspected"), "inspection_date"
            ),
            db["sale_transactions"].select(
                *pair_keys, true_lit.alias("bought"), "sale_date"
            ),
        ]
    )
    stages = {
        "saved_cnt": F.max("saved"),
        "inspected_cnt": F.max("inspected"),
        "saved_inspected_cnt": F.max("saved") & F.max("inspected"),
        "bought_cnt": F.max("bought"),
        "converted_cnt": F.max("sale_date") >= F.min("inspection_date"),
    }
    return (
        events.dropna(subset=pair_keys)
        .groupBy(*pair_keys)
        .agg(*(condition.alias(stage) for stage, condition in stages.items()))
        .groupBy("property_id")
        .agg(*(F.count_if(stage).alias(stage) for stage in stages))
        .join(db["homes"], "property_id")
        .groupBy("neighborhood_id")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
    )

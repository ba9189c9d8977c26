"""Approximate market metrics from mergeable sketches, which use bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_price_quantiles(db: Database, accuracy: int = 2000) -> DataFrame:
    """Estimate price quantiles for each neighborhood and for the whole market.

    Each estimate is an actual price in the group, with a relative rank error of at most
    ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("price", list(_QUANTILES.values()), accuracy)
    scope = F.when(F.grouping("neighborhood_id") == 1, "market").otherwise(
        "neighborhood"
    )
    return (
        db["homes"]
        .filter(F.col("price").isNotNull())
        .rollup("neighborhood_id")
        .agg(
            scope.alias("scope_name"),
            F.count("*").alias("price_cnt"),
            quantiles.alias("bands"),
        )
        .select(
            "scope_name",
            "neighborhood_id",
            "price_cnt",
            *(F.col("bands")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_neighborhood_reach(db: Database, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct buyers who favorited or inspected a home, per neighborhood.

    The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, or 0.8% by default.
    """
    interactions = union_all(
        db[table].select("buyer_id", "property_id")
        for table in ("favorites", "inspections")
    )
    home_neighborhoods = db["homes"].select("property_id", "neighborhood_id").dropna()
    approx_buyer_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("buyer_id", sketch_bits)
    )
    return (
        join_to_one(interactions.dropna(), home_neighborhoods, "property_id", "inner")
        .groupBy("neighborhood_id")
        .agg(F.count("*").alias("contact_rows"), approx_buyer_count.alias("buyers_est"))
    )

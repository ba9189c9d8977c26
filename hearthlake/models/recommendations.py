"""Home recommendations based on the saves of buyers with the same area of interest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import top_n_per_group, number_rows
from hearthlake.operators.positions import expand_positions, first_free_positions
from hearthlake.reports.summaries import saved_pairs
from hearthlake.sources.scratch import materialize

# Weight of a stated preference, relative to one saved home, when assigning a buyer's area.
_PREFERENCE_WEIGHT = 1.5
# Pseudo-count of saves that each home gets in its own area.
_LOCAL_SAVES = 0.5
# Prior strength of a home's market-wide save rate, as an equivalent number of buyers.
_MARKET_BUYERS = 3.0


def recommend_homes(
    db: Database, n: int = 10, holdout_every: int | None = 5
) -> DataFrame:
    """Recommend the top ``n`` unsaved homes to each buyer with at least one saved home.

    A buyer's area is the neighborhood inferred from their preference and favorites. A home's
    ``score`` estimates the share of that area's buyers who save it. Homes are ranked once per area
    and each buyer gets the highest-ranked unsaved ones, which avoids pairwise buyer comparisons.

    Args:
        holdout_every: Hold out buyer-home pairs whose ids sum to a multiple of this value for
            evaluation. ``None`` trains on all favorites.
    """
    saved = _build_training_pairs(db, holdout_every)
    buyers = materialize(_assign_buyer_areas(db, saved))
    saved = join_to_one(
        saved.drop("neighborhood_id"), buyers.drop("saves"), "buyer_id", "inner"
    )
    saved = materialize(saved)
    order = ["area", F.desc("score"), "property_id"]
    ranked = number_rows(_score_homes(db, buyers, saved, n), order, "position")

    bounds = ranked.groupBy("area").agg(
        F.min("position").alias("position"), F.max("position").alias("last")
    )
    starts = materialize(
        join_to_one(buyers.drop("saves"), bounds, "area", "inner").drop("area")
    )
    saved_positions = join_to_one(saved, ranked, ["area", "property_id"], "inner")
    position = F.col("position")
    selected = first_free_positions(starts, saved_positions, "buyer_id", n, "pick_no")
    selected = selected.filter(position <= F.col("last")).drop("last")
    # Most selections rank near the top, so estimate hot keys there to avoid selecting twice.
    skew_proxy = starts.select(
        F.explode(F.sequence(position, position + n)).alias("position")
    )
    result = join_to_one(
        selected, ranked.drop("area"), "position", "inner", skewed_like=skew_proxy
    )
    return result.select("buyer_id", "pick_no", "property_id", "score")


def _build_training_pairs(db: Database, holdout_every: int | None) -> DataFrame:
    pairs = saved_pairs(db)
    if holdout_every:
        remainders = (
            F.col("buyer_id") % holdout_every + F.col("property_id") % holdout_every
        )
        pairs = pairs.filter(remainders % holdout_every != 0)
    homes = db["homes"].select("property_id", "neighborhood_id")
    matched = join_to_one(
        pairs, homes, "property_id", "inner", skewed_like=db["favorites"]
    )
    return materialize(matched)


def _assign_buyer_areas(db: Database, saved: DataFrame) -> DataFrame:
    """Return the ``area`` and number of ``saves`` for each known buyer with a saved home.

    The area is a struct, so buyers with a null neighborhood still share a non-null join key.
    """
    prefs = db["buyers"].select(
        "buyer_id",
        F.col("preferred_neighborhood_id").alias("neighborhood_id"),
        F.lit(_PREFERENCE_WEIGHT).alias("votes"),
    )
    votes = (
        union_all(
            [
                prefs,
                saved.select("buyer_id", "neighborhood_id", F.lit(1.0).alias("votes")),
            ]
        )
        .groupBy("buyer_id", "neighborhood_id")
        .agg(F.sum("votes").alias("votes"))
    )
    order = [F.isnull("neighborhood_id"), F.desc("votes"), "neighborhood_id"]
    return (
        top_n_per_group(votes, ["buyer_id"], order)
        .join(saved.groupBy("buyer_id").agg(F.count("*").alias("saves")), "buyer_id")
        .join(db.ids("buyers"), "buyer_id", "left_semi")
        .select("buyer_id", F.struct("neighborhood_id").alias("area"), "saves")
    )


def _score_homes(
    db: Database, buyers: DataFrame, saved: DataFrame, n: int
) -> DataFrame:
    """Score each area's candidates: local homes, its buyers' saves and globally popular homes.

    Each area gets enough popular homes to leave ``n`` unsaved for the buyer with the most saves.
    """
    areas = buyers.groupBy("area").agg(
        F.count("*").alias("buyers"), F.max("saves").alias("most")
    )
    save_counts = saved.groupBy("property_id").agg(F.count("*").alias("saves"))
    popularity = db.ids("homes").join(save_counts, "property_id", "left")
    popularity = number_rows(
        popularity.select("property_id", or_zero("saves")),
        [F.desc("saves"), "property_id"],
        "position",
    )
    market_rate = F.col("saves") / max(buyers.count(), 1)
    positions = expand_positions(
        areas.withColumn("position", F.lit(1)), "area", F.col("most") + n
    )
    signals = union_all(
        [
            saved.select("area", "property_id", F.lit(1.0).alias("weight")),
            db["homes"].select(
                F.struct("neighborhood_id").alias("area"),
                "property_id",
                F.lit(_LOCAL_SAVES).alias("weight"),
            ),
            join_to_one(positions, popularity, "position", "inner").select(
                "area", "property_id", (market_rate * _MARKET_BUYERS).alias("prior")
            ),
        ]
    )
    support = F.coalesce(F.sum("weight"), F.lit(0)) + F.coalesce(
        F.max("prior"), F.lit(0)
    )
    candidates = signals.groupBy("area", "property_id").agg(support.alias("support"))
    score = F.col("support") / (F.col("buyers") + _MARKET_BUYERS)
    with_area_stats = join_to_one(candidates, areas, "area", "inner")
    return with_area_stats.select("area", "property_id", score.alias("score"))

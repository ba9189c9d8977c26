"""Deduplicate buyer accounts by email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Change, Database, Edit
from hearthlake.errors import require_empty
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.quality.screening import count_references
from hearthlake.sources.scratch import materialize

# Tables whose rows are all reassigned to the surviving buyer, mapped to their summary count column.
_REASSIGNED_COUNT_COLUMNS = {
    "inspections": "inspections_moved",
    "mortgages": "mortgages_moved",
    "sale_transactions": "sales_moved",
}


def merge_duplicate_buyers(db: Database) -> Change:
    """Merge buyers who share an email into the one with the lowest id, reassigning their records.

    Emails are trimmed and compared case-insensitively; null and empty emails never match. A removed
    buyer's favorites are deduplicated, and moved only if they reference a home that no lower id in
    the group has saved. The outcomes count the records moved and dropped for each removed buyer.
    """
    survivors = _find_duplicate_emails(db).select("email", "kept_buyer_id")
    id_mapping = materialize(
        join_to_one(_get_buyer_emails(db), survivors, "email", "inner").drop("email")
    )
    duplicates = id_mapping.filter(F.col("buyer_id") != F.col("kept_buyer_id"))

    moved_favorites = materialize(
        join_to_one(db["favorites"].dropna(), id_mapping, "buyer_id", "inner")
        .groupBy("kept_buyer_id", "property_id")
        .agg(F.min("buyer_id").alias("buyer_id"))
        .filter(F.col("buyer_id") != F.col("kept_buyer_id"))
    )
    reassignment = Edit(
        assignments={"buyer_id": F.col("kept_buyer_id")}, using=duplicates
    )
    change = Change(
        edited={name: [Edit(using=duplicates)] for name in ("buyers", "favorites")}
        | {name: [reassignment] for name in _REASSIGNED_COUNT_COLUMNS},
        inserted={
            "favorites": moved_favorites.selectExpr(
                "kept_buyer_id AS buyer_id", "property_id"
            )
        },
        counters=db.last_ids("buyers"),
        outcomes=_build_merge_summary(db, duplicates, moved_favorites),
        screened=True,
    )

    merged_db = db.apply(change)
    require_empty(_find_duplicate_emails(merged_db), "An email is still shared")
    dangling_refs = count_references(merged_db, "buyers").join(
        duplicates, "buyer_id", "left_semi"
    )
    require_empty(dangling_refs, "Rows still refer to a removed buyer")
    return change


def _get_buyer_emails(db: Database) -> DataFrame:
    emails = db["buyers"].select("buyer_id", F.lower(F.trim("email")).alias("email"))
    return emails.filter(F.col("email") != "")


def _find_duplicate_emails(db: Database) -> DataFrame:
    agg_exprs = [
        F.min("buyer_id").alias("kept_buyer_id"),
        F.count("*").alias("accounts"),
    ]
    return (
        _get_buyer_emails(db)
        .groupBy("email")
        .agg(*agg_exprs)
        .filter(F.col("accounts") > 1)
    )


def _build_merge_summary(
    db: Database, duplicates: DataFrame, moved_favorites: DataFrame
) -> DataFrame:
    sources = {label: db[name] for name, label in _REASSIGNED_COUNT_COLUMNS.items()}
    sources |= {"favorites_moved": moved_favorites, "favorites": db["favorites"]}
    records = union_all(
        df.select("buyer_id", F.lit(label).alias("label"))
        for label, df in sources.items()
    )
    counts = records.groupBy("buyer_id").agg(
        *(F.count_if(F.col("label") == label).alias(label) for label in sources)
    )
    summary = duplicates.join(counts, "buyer_id", "left").fillna(0, list(sources))
    dropped_count = F.col("favorites") - F.col("favorites_moved")
    return summary.withColumn("favorites_dropped", dropped_count).drop("favorites")

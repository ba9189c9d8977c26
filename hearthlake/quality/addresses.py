"""Infer a home's neighborhood from its address.

A neighborhood matches if its name is a case-insensitive substring of the address. In a name,
``%`` and ``_`` are wildcards and a backslash escapes the next character. If several match, the
longest (most specific) name is chosen, with ties broken by lowest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.functions.patterns import contains_pattern
from hearthlake.operators.substrings import like_join


def name_pattern() -> Column:
    """Return the LIKE pattern that matches a neighborhood's name in a lowercased address."""
    return contains_pattern(F.lower("name")).alias("pattern")


def match_priority() -> Column:
    """Return a sort key that orders matches by longest name, then lowest id."""
    return F.struct((-F.length("name")).alias("brevity"), "neighborhood_id")


def prepare_address_texts(rows: DataFrame, key: str) -> DataFrame:
    """Return lowercased addresses in the schema that ``like_join`` expects."""
    return rows.select(F.col(key).alias("text_id"), F.lower("address").alias("text"))


def detect_neighborhoods(db: Database, rows: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and ``detected_id`` for each row whose ``address`` matches a neighborhood."""
    matches = _match_addresses(db, rows, key, F.min(match_priority()).alias("best"))
    return matches.groupBy(key).agg(
        F.min("best")["neighborhood_id"].alias("detected_id")
    )


def _match_addresses(
    db: Database, rows: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per address and matching name, aggregating duplicate names before the join."""
    neighborhoods = db["neighborhoods"].filter(F.col("name").isNotNull())
    patterns = neighborhoods.groupBy(name_pattern()).agg(*agg_exprs)
    return like_join(prepare_address_texts(rows, key), patterns).withColumnRenamed(
        "text_id", key
    )


def ambiguous_addresses(db: Database) -> DataFrame:
    """Return homes whose address matches zero or multiple neighborhoods, for manual review."""
    matches = _match_addresses(
        db,
        db["homes"],
        "property_id",
        F.count("*").alias("match_cnt"),
        F.min("neighborhood_id").alias("lowest_id"),
        F.max("neighborhood_id").alias("highest_id"),
    )
    match_counts = matches.groupBy("property_id").agg(
        F.sum("match_cnt").alias("match_cnt"),
        F.min("lowest_id").alias("lowest_id"),
        F.max("highest_id").alias("highest_id"),
    )
    return (
        db.ids("homes")
        .join(match_counts, "property_id", "left")
        .select("property_id", or_zero("match_cnt"), "lowest_id", "highest_id")
        .filter(F.col("match_cnt") != 1)
    )

"""Projected, filtered and sorted table extracts that serve as covering indexes for Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.errors import require_same_rows
from hearthlake.functions.logic import is_available
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import create_literal_df, union_all
from hearthlake.reports.agents import idle_agents
from hearthlake.reports.homes import (
    FAMILY_BEDROOMS,
    GOOD_SCHOOL_RATING,
    priciest_near_good_schools,
    top_family_homes,
)
from hearthlake.reports.neighborhoods import expensive_neighborhoods
from hearthlake.reports.sales import LARGE_SALE_THRESHOLD
from hearthlake.schema import AVAILABLE
from hearthlake.sources.filesystem import require_disjoint_paths
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.sources.sinks import write_clustered
from hearthlake.sources.warehouse import open_database


def family_homes_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write family-sized homes sorted by descending price and validate the report that uses them.

    Overwrites ``<out_dir>/family_homes`` and returns the extract read back from that path.
    """
    db, root = _prepare(spark, data_dir, out_dir)
    homes = db["homes"].filter(F.col("bedrooms") >= FAMILY_BEDROOMS)
    extract = write_clustered(
        homes.select("property_id", "price", "address", "neighborhood_id", "agent_id"),
        f"{root}/family_homes",
        [F.desc_nulls_first("price")],
    )
    require_same_rows(
        priciest_near_good_schools(db.with_tables(homes=extract)),
        top_family_homes(db),
        "top_family_homes differs on the extract",
    )
    return extract


def report_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write six extracts clustered by their first column and validate two reports against them.

    Each overwrites ``<out_dir>/<extract_name>``. Returns their row counts and key distributions.
    """
    db, root = _prepare(spark, data_dir, out_dir)
    write_tasks = {
        name: partial(write_clustered, df, f"{root}/{name}", df.columns[:1])
        for name, df in _define_extracts(db).items()
    }
    extracts = run_concurrently(spark, write_tasks)
    agent_db = db.with_tables(
        homes=extracts["agent_homes"],
        listings=extracts["available_listings"].withColumn("status", F.lit(AVAILABLE)),
    )
    neighborhood_db = db.with_tables(homes=extracts["neighborhood_prices"])
    for report, extract_db in (
        (expensive_neighborhoods, neighborhood_db),
        (idle_agents, agent_db),
    ):
        require_same_rows(
            report(extract_db), report(db), f"{report.__name__} differs on the extracts"
        )
    return _measure_key_distribution(spark, extracts)


def _prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Database, str]:
    root = resolve_output_folder(spark, out_dir, "extracts")
    require_disjoint_paths(spark, root, data_dir)
    return open_database(spark, data_dir), root


def _define_extracts(db: Database) -> dict[str, DataFrame]:
    good_school_neighborhoods = db["neighborhoods"].filter(
        F.col("school_rating") >= GOOD_SCHOOL_RATING
    )
    available_listings = db["listings"].filter(is_available())
    large_sales = db["sale_transactions"].filter(F.col("amount") > LARGE_SALE_THRESHOLD)
    return {
        "good_schools": good_school_neighborhoods.select("neighborhood_id", "name"),
        "neighborhood_prices": db["homes"].select("neighborhood_id", "price"),
        "agent_homes": db["homes"].select("agent_id", "property_id"),
        "available_listings": available_listings.select("property_id", "listing_id"),
        "property_favorites": db["favorites"].select("property_id", "buyer_id"),
        "large_sales": large_sales.select(
            "sale_date", "amount", "transaction_id", "buyer_id"
        ),
    }


def _measure_key_distribution(
    spark: SparkSession, extracts: dict[str, DataFrame]
) -> DataFrame:
    keys = union_all(
        df.select(F.lit(name).alias("extract_name"), df[0].cast("string").alias("key"))
        for name, df in extracts.items()
    )
    has_key = F.col("key").isNotNull()
    key_stats = (
        keys.groupBy("extract_name", "key")
        .count()
        .groupBy("extract_name")
        .agg(
            F.sum("count").alias("row_cnt"),
            F.count("key").alias("key_cnt"),
            F.sum(F.when(~has_key, F.col("count"))).alias("null_key_cnt"),
            F.max(F.when(has_key, F.col("count"))).alias("max_key_rows"),
        )
    )
    extract_names = create_literal_df(
        spark, [{"extract_name": n} for n in extracts], "extract_name string"
    )
    return extract_names.join(key_stats, "extract_name", "left").fillna(0)

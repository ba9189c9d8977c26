"""Build the final table state after applying all decided requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.agents import resolve_successor_chains, with_final_agents
from hearthlake.changes.deletes import apply_delete_rule
from hearthlake.changes.feed import get_latest_records
from hearthlake.changes.listing_guard import to_listing_rows
from hearthlake.changes.sales import with_sale_terms
from hearthlake.database import Database, Upsert
from hearthlake.functions.logic import is_true
from hearthlake.operators.frames import conform_to_schema
from hearthlake.operators.joins import join_to_one
from hearthlake.plans.replay.market import MarketResult, PreparedRequests
from hearthlake.plans.replay.places import NeighborhoodReplay
from hearthlake.plans.replay.timeline import is_kind
from hearthlake.request_log import (
    ADD_PROPERTY,
    MIN_SEQ,
    IMPORT_PROPERTY,
    SALE,
    is_successful,
)
from hearthlake.schema import SOLD
from hearthlake.sources.scratch import with_known_size


def final_tables(
    db: Database,
    places: NeighborhoodReplay,
    orders: PreparedRequests,
    market: MarketResult,
    departures: DataFrame,
) -> dict[str, DataFrame]:
    """Return the final state of every base table, keyed by table name.

    Each row is tagged with the sequence number of the request that wrote it. A parent delete only
    affects rows written before it, since the parent may be deleted and then reinserted.
    """
    deletes_by_table = {
        "neighborhoods": places.removals,
        "buyers": orders.buyer_removals,
        "homes": market.home_removals,
    }
    successful_sales = with_sale_terms(market.sales.filter(is_successful()))
    inserts_by_table = {
        "sale_transactions": successful_sales,
        "mortgages": successful_sales.withColumnRenamed(
            "transaction_id", "mortgage_id"
        ),
    }
    tables = {
        name: _apply_deletes(
            db,
            name,
            _union_with_write_times(db[name], inserts_by_table.get(name)),
            deletes_by_table,
        )
        for name in (
            "buyers",
            "sellers",
            "schools",
            "inspections",
            "favorites",
            *inserts_by_table,
        )
    }
    tables["buyers"] = tables["buyers"].join(
        orders.buyer_removals, "buyer_id", "left_anti"
    )
    tables["listings"] = _apply_deletes(
        db, "listings", _build_listings(db, market), deletes_by_table
    )
    successors = resolve_successor_chains(departures, [])
    tables["homes"] = with_final_agents(
        _build_homes(db, market, deletes_by_table), successors, db["homes"]
    )
    tables["agents"] = db["agents"].join(departures, "agent_id", "left_anti")
    tables["neighborhoods"] = places.table
    return {name: df.select(*db[name].columns) for name, df in tables.items()}


def _union_with_write_times(
    existing: DataFrame, inserted: DataFrame | None
) -> DataFrame:
    df = existing.withColumn("request_seq", F.lit(MIN_SEQ))
    return (
        df
        if inserted is None
        else df.unionByName(conform_to_schema(inserted, dict(df.dtypes)))
    )


def _flag_deleted_later(
    rows: DataFrame,
    join_key: str,
    deletes: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``outlived``: whether the referenced row was deleted after this row was written."""
    last_deletes = deletes.select(
        F.col(deletes.columns[0]).alias(join_key), "last_removed"
    )
    is_deleted_later = is_true(F.col("last_removed") > F.col("request_seq"))
    joined = join_to_one(rows, last_deletes, join_key, skewed_like=skewed_like)
    return joined.select(*rows.columns, is_deleted_later.alias("outlived"))


def _apply_deletes(
    db: Database,
    table_name: str,
    rows: DataFrame,
    deletes_by_table: Mapping[str, DataFrame],
) -> DataFrame:
    for foreign_key in db.links(table=table_name):
        if foreign_key.parent in deletes_by_table:
            flagged = _flag_deleted_later(
                rows,
                foreign_key.column,
                deletes_by_table[foreign_key.parent],
                db[table_name],
            )
            rows = apply_delete_rule(flagged, foreign_key, F.col("outlived")).drop(
                "outlived"
            )
    return rows


def _build_homes(
    db: Database, market: MarketResult, deletes_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    def drop_deleted(rows: DataFrame) -> DataFrame:
        flagged = _flag_deleted_later(rows, "property_id", deletes_by_table["homes"])
        return flagged.filter(~F.col("outlived")).drop("outlived")

    homes = drop_deleted(
        _union_with_write_times(db["homes"], market.homes.filter(is_kind(ADD_PROPERTY)))
    )
    homes = _apply_deletes(db, "homes", homes, deletes_by_table).drop("request_seq")
    imported = drop_deleted(market.homes.filter(is_kind(IMPORT_PROPERTY)))
    merged = with_known_size(get_latest_records(imported, homes))
    return Upsert(merged.drop("merge_action"), ["property_id"]).applied_to(homes)


def _build_listings(db: Database, market: MarketResult) -> DataFrame:
    """Return each listing's latest version per home ``era``; deletes later drop earlier eras."""
    initial_versions = _union_with_write_times(
        db["listings"], market.homes.filter(is_kind(ADD_PROPERTY))
    )
    latest_versions = to_listing_rows(market.puts.filter("is_final"), "request_seq")
    listings = Upsert(latest_versions, ["listing_id"]).applied_to(initial_versions)
    last_sales = (
        market.sales.filter(is_successful() & is_kind(SALE))
        .groupBy("property_id")
        .agg(F.max("request_seq").alias("last_sale"))
    )
    status = F.when(F.col("last_sale") > F.col("request_seq"), SOLD).otherwise(
        F.col("status")
    )
    joined = join_to_one(
        listings, last_sales, "property_id", skewed_like=db["listings"]
    )
    return joined.withColumn("status", status)

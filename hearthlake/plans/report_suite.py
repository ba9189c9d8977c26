"""The standard report suite: three table changes, then eleven reports on the updated tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.changes.homes import PROMOTION_FACTOR, discount_price_band
from hearthlake.changes.listings import is_stale, purge_stale_listings
from hearthlake.changes.rows import insert_rows
from hearthlake.database import Change, Database
from hearthlake.errors import VerificationError, require_empty
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.operators.frames import create_literal_df
from hearthlake.reports import agents, buyers, homes, mortgages, neighborhoods, sales
from hearthlake.sources.scratch import resolve_output_folder, scratch_scope
from hearthlake.sources.sinks import write_report
from hearthlake.sources.warehouse import Warehouse

NEW_NEIGHBORHOOD = {
    "neighborhood_id": 3101,
    "name": "Quelvith Gardens",
    "school_rating": 9,
    "air_quality_index": 42.7,
    "crime_float": 3.8,
}


def run_report_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
    new_neighborhood: Mapping = NEW_NEIGHBORHOOD,
    file_format: str = "parquet",
) -> DataFrame:
    """Apply the three standard changes, then write each standard report to its own directory.

    Reports overwrite ``<out_dir>/reports/query04`` and so on. Each change is read back and
    verified, and the first failure aborts the run. A restart skips completed changes, so the
    discount is never applied twice. Returns the number of rows changed or reported per step.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "report-suite"), data_dir
    )
    row_counts = [
        _add(warehouse, new_neighborhood),
        _apply_discount(warehouse),
        _purge(warehouse, as_of),
    ]
    db = warehouse.database()
    for report in (
        homes.top_family_homes,
        neighborhoods.expensive_neighborhoods,
        neighborhoods.neighborhood_price_rank,
        buyers.high_budget_buyers,
        homes.undervalued_homes,
        homes.priciest_per_neighborhood,
        homes.most_favorited,
        agents.idle_agents,
        buyers.open_leads,
        sales.monthly_sales_growth,
        partial(mortgages.mortgage_history, as_of=as_of),
    ):
        report_dir = f"{warehouse.root}/reports/{_label(len(row_counts) + 1)}"
        with scratch_scope():
            row_counts.append(
                write_report(report(db), report_dir, file_format=file_format).count()
            )
    rows = [
        {"report": _label(i), "row_cnt": count}
        for i, count in enumerate(row_counts, start=1)
    ]
    return create_literal_df(spark, rows, "report string, row_cnt bigint")


def _label(number: int) -> str:
    return f"query{number:02d}"


def _add(warehouse: Warehouse, neighborhood: Mapping) -> int:
    matches_id = F.col("neighborhood_id") == neighborhood["neighborhood_id"]

    def insert_if_absent(db: Database, row: Mapping) -> Change:
        is_new = homes.lookup(db, "neighborhoods", matches_id).isEmpty()
        return insert_rows(db, "neighborhoods", [row] if is_new else [])

    step = warehouse.run("add_neighborhood", insert_if_absent, row=dict(neighborhood))
    if homes.lookup(step.db, "neighborhoods", matches_id).isEmpty():
        raise VerificationError("The new neighborhood cannot be read back")
    return step.rows_affected


def _apply_discount(warehouse: Warehouse) -> int:
    step = warehouse.run("discount_price_band", discount_price_band)
    written = step.outcomes.join(step.db["homes"], "property_id", "left")
    is_price_mismatch = ~F.col("price").eqNullSafe(
        F.col("old_price") * PROMOTION_FACTOR
    )
    require_empty(
        written.filter(is_price_mismatch), "A discounted price was not written"
    )
    return step.rows_affected


def _purge(warehouse: Warehouse, as_of: date) -> int:
    step = warehouse.run("purge_stale_listings", purge_stale_listings, as_of=as_of)
    require_empty(
        homes.lookup(step.db, "listings", is_stale(as_of)), "Stale listings remain"
    )
    return step.rows_affected

"""Year-end close and rollover jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.changes.audit import audit_sales, get_latest_audit_rows
from hearthlake.changes.deletes import truncate_table
from hearthlake.database import Database
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.operators.joins import join_to_one
from hearthlake.schema import AUDIT
from hearthlake.sources.filesystem import require_disjoint_paths
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.sources.sinks import write_report
from hearthlake.sources.warehouse import Warehouse, open_database


def export_sales_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Export all sales with their buyer and address as CSV, and return the exported rows.

    Sales from prior years overwrite ``<out_dir>/sales_ledger``, and the remaining sales are
    then appended.
    """
    ledger_dir = f"{resolve_output_folder(spark, out_dir, 'ledger')}/sales_ledger"
    require_disjoint_paths(spark, ledger_dir, data_dir)
    db = open_database(spark, data_dir)
    closed_filter, current_filter = _build_period_filters(as_of)
    write_report(sales_ledger(db, closed_filter), ledger_dir, "csv")
    return write_report(
        sales_ledger(db, current_filter), ledger_dir, "csv", append=True
    )


def sales_ledger(db: Database, condition: str = "true") -> DataFrame:
    """Return sales matching a SQL ``condition``, enriched with buyer name and home address."""
    sales = db["sale_transactions"].filter(condition)
    buyer_names = db["buyers"].select("buyer_id", F.col("name").alias("buyer"))
    addresses = db["homes"].select("property_id", "address")
    sales_with_buyer = join_to_one(sales, buyer_names, "buyer_id")
    return join_to_one(
        sales_with_buyer, addresses, "property_id", skewed_like=sales
    ).select("transaction_id", "sale_date", "amount", "buyer", "address")


def latest_audit_after_truncate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
    n: int = 2,
) -> DataFrame:
    """Audit prior years' sales, truncate the audit table, audit the rest and return the latest rows.

    Truncating the table preserves its id counter, so ids are never reused.
    """
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "audit"), data_dir
    )
    closed_filter, current_filter = _build_period_filters(as_of)
    warehouse.run(
        "audit_closed_years", audit_sales, as_of=as_of, condition=closed_filter
    )
    warehouse.run("truncate_audit", truncate_table, table=AUDIT.name)
    final_step = warehouse.run(
        "audit_current_year", audit_sales, as_of=as_of, condition=current_filter
    )
    return get_latest_audit_rows(final_step.db, n)


def _build_period_filters(as_of: date) -> tuple[str, str]:
    """Return SQL filters for sales before the ``as_of`` year and the rest, including null dates."""
    closed_filter = f"sale_date < DATE '{date(as_of.year, 1, 1)}'"
    return closed_filter, f"sale_date IS NULL OR NOT {closed_filter}"

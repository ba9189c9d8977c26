"""Append-only audit trail with one row per inserted sale."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Change, Database
from hearthlake.functions.clock import EXPORT_DATE, start_of_day
from hearthlake.operators.ordering import number_rows
from hearthlake.schema import AUDIT

# An audit note is this prefix followed by the id of the sold property.
NOTE_PREFIX = "Sale recorded for property "


def audit_note() -> Column:
    """Build the audit note for a sale. A null ``property_id`` yields only the prefix."""
    return F.concat_ws(
        "", F.lit(NOTE_PREFIX), F.col("property_id").cast("string")
    ).alias("note")


def audit_rows(sales: DataFrame, logged_at: Column) -> DataFrame:
    """Build audit table rows from sales that already have an ``audit_id``."""
    return sales.select(
        F.col("audit_id").alias("id"),
        F.col("transaction_id").alias("tx_id"),
        audit_note(),
        logged_at.alias("logged_at"),
    )


def log_sales(db: Database, sales: DataFrame, logged_at: Column) -> Change:
    """Append one audit row per sale, with consecutive ids in ``transaction_id`` order."""
    sales = sales.select("transaction_id", "property_id")
    last_ids = db.last_ids(AUDIT.name)
    numbered = number_rows(
        sales, ["transaction_id"], "audit_id", last_ids[AUDIT.name] + 1
    )
    return Change(
        inserted={AUDIT.name: audit_rows(numbered, logged_at)}, counters=last_ids
    )


def audit_sales(
    db: Database, as_of: date = EXPORT_DATE, condition: str = "true"
) -> Change:
    """Log existing sales that match a SQL ``condition`` as if they were inserted on ``as_of``."""
    return log_sales(db, db["sale_transactions"].filter(condition), start_of_day(as_of))


def get_latest_audit_rows(db: Database, n: int = 2) -> DataFrame:
    """Return the latest ``n`` audit rows, each with the audit table's total row count."""
    audit = db[AUDIT.name]
    latest = audit.orderBy(F.desc("id")).limit(n)
    return latest.withColumn("audit_rows", audit.agg(F.count("*")).scalar())

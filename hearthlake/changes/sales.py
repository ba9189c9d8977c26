"""Record sales. Each sale is inserted atomically with its mortgage and audit row."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.audit import audit_note, audit_rows
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Edit
from hearthlake.functions.clock import utc_day
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import SkewProfile, flag_present, join_to_one
from hearthlake.operators.ordering import NumberedRows, number_and_count
from hearthlake.request_log import (
    ACCEPTED,
    FINANCED_SALE,
    SALE,
    get_rejected_requests,
    is_successful,
)
from hearthlake.schema import (
    AUDIT,
    LOAN_TO_VALUE_RATIO,
    SOLD,
    STANDARD_INTEREST_RATE,
    STANDARD_TERM_YEARS,
    TABLES,
)
from hearthlake.sources.scratch import materialize

COMMITTED_SALES = "committed_sales"


@request_handler(SALE)
def record_sales(db: Database) -> Change:
    """Process ``sale`` requests: insert the sale, mortgage and audit row, and close listings.

    Every request consumes the next sale id, even if it is rejected. The mortgage shares that id,
    so the request is rejected if an existing mortgage has it. Availability and budget are not
    checked.
    """
    change = process_sale_requests(db, SALE)
    closures = _get_listing_closures(db, change.outcomes)
    outcome_columns = [
        "outcome",
        "transaction_id",
        "sale_date",
        "loan_amount",
        "interest_rate",
        "term_years",
    ]
    accepted_outcomes = (
        union_all([change.outcomes, closures])
        .groupBy("request_seq")
        .agg(
            *(F.max(name).alias(name) for name in (*outcome_columns, "listings_closed"))
        )
        .fillna(0, ["listings_closed"])
    )
    rejected_outcomes = change.rejected.selectExpr("request_seq", "reason AS outcome")
    edited = {"listings": [_build_close_listings_edit(closures)]}
    return replace(
        change,
        edited=edited,
        outcomes=union_all([accepted_outcomes, rejected_outcomes]),
    )


@request_handler(FINANCED_SALE)
def record_financed_sales(db: Database) -> Change:
    """Process ``financed_sale`` requests with standard mortgage terms, leaving listings unchanged.

    Requests are rejected for the same reasons as in ``record_sales``. A rejected request writes no
    sale, mortgage or audit row. The outcomes list the recorded sales.
    """
    change = process_sale_requests(db, FINANCED_SALE)
    accepted_outcomes = change.outcomes.select(
        "request_seq",
        "transaction_id",
        "buyer_id",
        "property_id",
        "amount",
        "loan_amount",
        audit_note(),
        F.col("requested_at").alias("logged_at"),
        "audit_id",
    )
    return replace(change, outcomes=accepted_outcomes)


def process_sale_requests(
    db: Database, kind: str, skip_taken_ids: bool = False
) -> Change:
    """Insert the rows for one kind of sale request, leaving listings unchanged.

    The outcomes are the accepted requests with their ids and terms.

    Args:
        skip_taken_ids: Also start above the last mortgage id, to avoid id collisions.
    """
    last_ids = last_sale_ids(db, skip_taken_ids)
    numbered = assign_sale_ids(db.requests(kind), last_ids)
    mortgage_ids = db.ids("mortgages", "transaction_id")
    mortgage_ids = mortgage_ids.filter(
        F.col("transaction_id") > last_ids["sale_transactions"]
    )
    flagged = flag_present(numbered.rows, mortgage_ids, "taken", unique=True)
    decisions = materialize(
        _validate_sale_requests(db, flagged, F.col("taken"), numbered.rows)
    )
    accepted = with_sale_terms(decisions.filter(is_successful()))
    return Change(
        inserted=_build_insert_rows(accepted),
        counters=last_ids | {"sale_transactions": numbered.last},
        outcomes=accepted,
        rejected=get_rejected_requests(decisions),
        decided=decisions.withColumn(
            "new_id", F.when(is_successful(), F.col("transaction_id"))
        ),
    )


@request_handler(SALE, FINANCED_SALE)
def commit_sale_batches(db: Database) -> Change:
    """Commit each batch of sale requests atomically: one invalid request rejects the whole batch.

    The ``committed_sales`` table maps each recorded sale to its request and batch. The outcomes
    have one row per batch.
    """
    requests = db.requests(SALE, FINANCED_SALE)
    validated = materialize(
        _validate_sale_requests(db, requests, F.lit(False), requests)
    )
    invalid_seq = F.when(~is_successful(), F.col("request_seq"))
    batches = validated.groupBy("batch_id").agg(
        F.count("*").alias("request_cnt"),
        F.count(invalid_seq).alias("bad_cnt"),
        F.min(invalid_seq).alias("first_bad_seq"),
        F.coalesce(F.min_by("outcome", invalid_seq), F.lit(ACCEPTED)).alias("outcome"),
    )
    batch_outcomes = batches.select("batch_id", "outcome")
    decisions = join_to_one(
        validated.drop("outcome"), batch_outcomes, "batch_id", "inner"
    )
    last_ids = last_sale_ids(db, skip_taken_ids=True)
    accepted = with_sale_terms(
        assign_sale_ids(decisions.filter(is_successful()), last_ids).rows
    )
    committed_sales = accepted.select(
        "request_seq", "batch_id", "transaction_id", "amount"
    )
    return Change(
        inserted={**_build_insert_rows(accepted), COMMITTED_SALES: committed_sales},
        edited={"listings": [close_listings(db, accepted)]},
        counters=last_ids,
        outcomes=batches.withColumn("is_committed", is_successful()).drop("outcome"),
        rejected=get_rejected_requests(decisions),
        decided=union_all(
            [
                accepted.withColumnRenamed("transaction_id", "new_id"),
                decisions.filter(~is_successful()),
            ]
        ),
    )


def close_listings(db: Database, accepted: DataFrame) -> Edit:
    """Mark every listing of the homes in accepted ``sale`` requests as sold."""
    return _build_close_listings_edit(_get_listing_closures(db, accepted))


def build_batch_summary(db: Database, batches: DataFrame) -> DataFrame:
    """Add each batch's committed row count and amount to the ``commit_sale_batches`` outcomes."""
    committed_totals = (
        db[COMMITTED_SALES]
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rows_written"), F.sum("amount").alias("amount_written")
        )
    )
    return batches.join(committed_totals, "batch_id", "left").fillna(
        0, ["rows_written"]
    )


def last_sale_ids(db: Database, skip_taken_ids: bool = False) -> dict[str, int]:
    """Return the last used sale and audit ids, optionally counting mortgage ids as used sale ids."""
    if not skip_taken_ids:
        return db.last_ids("sale_transactions", AUDIT.name)
    last_ids = db.last_ids("sale_transactions", "mortgages", AUDIT.name)
    return last_ids | {
        "sale_transactions": max(last_ids["sale_transactions"], last_ids["mortgages"])
    }


def assign_sale_ids(requests: DataFrame, last_ids: Mapping[str, int]) -> NumberedRows:
    """Assign consecutive ``transaction_id`` and ``audit_id`` values in request order."""
    last_sale_id = last_ids["sale_transactions"]
    rows, last_assigned_id = number_and_count(
        requests, ["request_seq"], "transaction_id", last_sale_id + 1
    )
    audit_id = F.col("transaction_id") - last_sale_id + last_ids[AUDIT.name]
    return NumberedRows(rows.withColumn("audit_id", audit_id), last_assigned_id)


def sale_outcome(
    buyer_exists: Column, home_exists: Column, is_duplicate_id: Column
) -> Column:
    """Return a sale's first rejection reason, or ``accepted``. A null buyer or home is allowed."""
    return (
        F.when(F.col("buyer_id").isNotNull() & ~buyer_exists, "unknown_buyer")
        .when(F.col("property_id").isNotNull() & ~home_exists, "unknown_property")
        .when(is_duplicate_id, "mortgage_id_taken")
        .otherwise(ACCEPTED)
    )


def with_sale_terms(requests: DataFrame) -> DataFrame:
    """Add the sale date and mortgage terms to sale requests."""

    def resolve_term(name: str, default: float) -> Column:
        if name not in requests.columns:
            return F.lit(default)
        return F.coalesce(F.when(F.col("kind") == SALE, F.col(name)), F.lit(default))

    return requests.withColumns(
        {
            "sale_date": utc_day("requested_at"),
            "loan_amount": F.col("amount") * LOAN_TO_VALUE_RATIO,
            "interest_rate": resolve_term("interest_rate", STANDARD_INTEREST_RATE),
            "term_years": resolve_term("term_years", STANDARD_TERM_YEARS),
        }
    )


def _build_insert_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to insert into each table from accepted requests with terms and ids."""
    mortgages = accepted.withColumnRenamed("transaction_id", "mortgage_id")
    return {
        "sale_transactions": accepted.select(*TABLES["sale_transactions"].columns),
        "mortgages": mortgages.select(*TABLES["mortgages"].columns),
        AUDIT.name: audit_rows(accepted, F.col("requested_at")),
    }


def _validate_sale_requests(
    db: Database, requests: DataFrame, is_duplicate_id: Column, source_df: DataFrame
) -> DataFrame:
    """Add each request's ``outcome``, profiling join key skew on the upstream ``source_df``."""
    skew = SkewProfile(source_df, "buyer_id", "property_id")
    flagged = flag_present(requests, db.ids("buyers"), "buyer_known", skewed_like=skew)
    flagged = flag_present(flagged, db.ids("homes"), "home_known", skewed_like=skew)
    outcome = sale_outcome(F.col("buyer_known"), F.col("home_known"), is_duplicate_id)
    return flagged.select(*requests.columns, outcome.alias("outcome"))


def _get_listing_closures(db: Database, accepted: DataFrame) -> DataFrame:
    """Return ``listings_closed`` and the first ``request_seq`` per sold home with open listings."""
    sales = accepted.filter(F.col("kind") == SALE).select("property_id", "request_seq")
    open_listings = db["listings"].filter(_is_open()).select("property_id")
    closure_counts = (
        union_all([sales, open_listings])
        .groupBy("property_id")
        .agg(
            F.min("request_seq").alias("request_seq"),
            F.count_if(F.isnull("request_seq")).alias("listings_closed"),
        )
    )
    return materialize(closure_counts.dropna().filter(F.col("listings_closed") > 0))


def _build_close_listings_edit(closures: DataFrame) -> Edit:
    return Edit(_is_open(), {"status": F.lit(SOLD)}, closures.select("property_id"))


def _is_open() -> Column:
    return ~F.col("status").eqNullSafe(SOLD)

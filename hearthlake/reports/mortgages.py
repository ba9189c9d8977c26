"""Reports on mortgages and the sales they finance."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.functions.money import to_decimal_amount
from hearthlake.operators.joins import join_many_to_many, join_to_one
from hearthlake.operators.ordering import count_before, with_running_aggregates
from hearthlake.schema import LOAN_TO_VALUE_RATIO

_BUYER_PROPERTY_KEYS = ["buyer_id", "property_id"]


def mortgage_history(
    db: Database, as_of: date = EXPORT_DATE, property_id: int | None = None
) -> DataFrame:
    """Left join mortgages to sales on buyer and property.

    ``history_no`` is the row number within each home, ordered by sale date. Null dates are sorted
    as if they were ``as_of``.

    Args:
        property_id: If set, restrict the report to this home.
    """
    db = db.narrowed("property_id", property_id, "mortgages", "sale_transactions")
    mortgages = db["mortgages"]
    sales = db["sale_transactions"]
    history = join_many_to_many(mortgages, sales, _BUYER_PROPERTY_KEYS, "left").select(
        "mortgage_id",
        "transaction_id",
        "property_id",
        "buyer_id",
        "loan_amount",
        "interest_rate",
        "term_years",
        F.col("amount").alias("sale_price"),
        "sale_date",
    )
    order_by = [
        "property_id",
        F.coalesce("sale_date", F.lit(as_of)),
        "mortgage_id",
        "transaction_id",
    ]
    numbered = with_running_aggregates(
        history, order_by, history_no=count_before(["property_id"])
    )
    return numbered.withColumn("history_no", F.col("history_no") + 1)


def multi_mortgage_properties(db: Database, n: int = 10) -> DataFrame:
    """Return the top ``n`` properties by mortgage count, among those with at least two."""
    return (
        db["mortgages"]
        .groupBy("property_id")
        .agg(F.count("*").alias("mortgage_cnt"))
        .filter(F.col("mortgage_cnt") > 1)
        .orderBy(F.desc("mortgage_cnt"), F.asc_nulls_last("property_id"))
        .limit(n)
    )


def mortgage_balances(db: Database, as_of: date = EXPORT_DATE) -> DataFrame:
    """Compute each amortizing loan's monthly payment and outstanding balance in the ``as_of`` month.

    Payments start with the first sale of the home to the borrower. If there is no such sale, the
    balance is null. Only loans with a positive amount and term and a non-negative rate are included.
    """
    principal = F.col("loan_amount")
    monthly_rate = F.col("interest_rate") / 1200
    num_payments = F.col("term_years").cast("bigint") * 12
    start_dates = (
        db["sale_transactions"]
        .groupBy(*_BUYER_PROPERTY_KEYS)
        .agg(F.min("sale_date").alias("start_date"))
    )
    valid_mortgages = db["mortgages"].filter(
        (principal > 0) & (monthly_rate >= 0) & (num_payments > 0)
    )

    def annuity_factor(periods: Column) -> Column:
        """Return the present value of ``periods`` monthly payments of 1."""
        return F.when(monthly_rate == 0, periods).otherwise(
            F.abs(F.expm1(-periods * F.log1p(monthly_rate))) / monthly_rate
        )

    months_elapsed = (
        (as_of.year - F.year("start_date")) * 12 + as_of.month - F.month("start_date")
    )
    payments_made = (
        F.when(months_elapsed < 0, 0)
        .when(months_elapsed > num_payments, num_payments)
        .otherwise(months_elapsed)
    )
    return join_to_one(valid_mortgages, start_dates, _BUYER_PROPERTY_KEYS).select(
        "mortgage_id",
        (principal / annuity_factor(num_payments)).alias("monthly_payment"),
        "start_date",
        payments_made.cast("int").alias("payments_made"),
        (
            principal
            * annuity_factor(num_payments - payments_made)
            / annuity_factor(num_payments)
        ).alias("balance"),
    )


def reconcile_sales_mortgages(db: Database, tolerance: float = 0.01) -> DataFrame:
    """Reconcile sales with mortgages by id, expecting the same buyer and property and an 80% LTV."""

    def select_deals(
        table: str, id_col: str, amount_col: str, parties_alias: str
    ) -> DataFrame:
        return db[table].select(
            F.col(id_col).alias("deal_id"),
            amount_col,
            F.struct(*_BUYER_PROPERTY_KEYS).alias(parties_alias),
        )

    sales = select_deals("sale_transactions", "transaction_id", "amount", "sale")
    loans = select_deals("mortgages", "mortgage_id", "loan_amount", "loan")
    deviation = F.abs(
        to_decimal_amount("loan_amount")
        - to_decimal_amount("amount") * Decimal(str(LOAN_TO_VALUE_RATIO))
    )
    finding = (
        F.when(F.col("loan").isNull(), "sale_only")
        .when(F.col("sale").isNull(), "mortgage_only")
        .when(F.col("sale") != F.col("loan"), "other_parties")
        .when(deviation.isNull(), "no_amount")
        .when(deviation > to_decimal_amount(F.lit(tolerance)), "other_share")
        .otherwise("ok")
    )
    deals = sales.join(loans, "deal_id", "full")
    return deals.select("deal_id", "amount", "loan_amount", finding.alias("finding"))

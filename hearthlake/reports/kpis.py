"""Dashboard KPIs per neighborhood, agent and buyer, also exposed as SQL table functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.operators.frames import create_literal_df
from hearthlake.operators.joins import join_to_one
from hearthlake.reports import summaries


def neighborhood_stats(db: Database) -> DataFrame:
    """Compute price statistics per neighborhood. The school rating is null if it has no homes."""
    price_stats = (
        db["homes"]
        .groupBy("neighborhood_id")
        .agg(
            F.count("*").alias("property_cnt"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    rating = F.when(
        F.col("property_cnt").isNotNull(), F.col("school_rating").cast("double")
    )
    neighborhoods = db["neighborhoods"].join(price_stats, "neighborhood_id", "left")
    return neighborhoods.select(
        "neighborhood_id",
        or_zero("property_cnt"),
        "avg_price",
        "min_price",
        "max_price",
        rating.alias("avg_school"),
    )


def agent_kpis(db: Database) -> DataFrame:
    """Compute KPIs per agent, including the fan-out of joining each home's listings to its sales.

    A home with two listings and two sales counts four times, and each of its sales twice. This is
    the dashboard's established definition; ``agent_kpis_uninflated`` counts everything once.
    The fan-out is reproduced with weights, so the joined rows are never generated.
    """
    one = F.lit(1)
    return _compute_agent_metrics(
        db, F.coalesce("sale_cnt", one), F.coalesce("listing_cnt", one)
    )


def agent_kpis_uninflated(db: Database) -> DataFrame:
    """Compute KPIs per agent, counting every home, listing and sale once."""
    return _compute_agent_metrics(db, F.lit(1), F.lit(1))


def _compute_agent_metrics(
    db: Database, listing_weight: Column, sale_weight: Column
) -> DataFrame:
    metrics = (
        db["homes"]
        .join(summaries.listings_by_home(db), "property_id", "left")
        .join(summaries.sales_by_home(db), "property_id", "left")
        .groupBy("agent_id")
        .agg(
            F.sum(F.col("active_cnt") * listing_weight).alias("active_listings"),
            F.sum(F.col("sold_cnt") * listing_weight).alias("sold_listings"),
            F.sum(listing_weight * sale_weight).alias("total_properties"),
            F.sum(F.col("amount_sum") * sale_weight).alias("total_sales_value"),
            F.sum(F.col("amount_cnt") * sale_weight).alias("amount_cnt"),
            F.max("last_sale_date").alias("last_sale_date"),
        )
    )
    agents = db.ids("agents").join(metrics, "agent_id", "left")
    return agents.select(
        "agent_id",
        or_zero("active_listings"),
        or_zero("sold_listings"),
        or_zero("total_properties"),
        "total_sales_value",
        F.try_divide("total_sales_value", "amount_cnt").alias("avg_sale_amount"),
        "last_sale_date",
    )


def buyer_activity(db: Database) -> DataFrame:
    """Summarize favorites, inspections and spending per buyer. Duplicate feed rows count once."""
    favorites = (
        summaries.saved_pairs(db)
        .groupBy("buyer_id")
        .agg(F.count("*").alias("favourite_cnt"))
    )
    inspections = (
        db["inspections"]
        .groupBy("buyer_id")
        .agg(
            F.count_distinct("inspection_id").alias("inspection_cnt"),
            F.max("inspection_date").alias("last_inspection"),
        )
    )
    purchases = (
        db["sale_transactions"]
        .groupBy("buyer_id")
        .agg(
            F.sum("amount").alias("total_purchased"),
            F.max("sale_date").alias("last_purchase"),
        )
    )
    activity = db.ids("buyers")
    for metrics in (favorites, inspections, purchases):
        activity = activity.join(metrics, "buyer_id", "left")
    return activity.select(
        "buyer_id",
        or_zero("favourite_cnt"),
        or_zero("inspection_cnt"),
        "total_purchased",
        "last_inspection",
        "last_purchase",
    )


def get_metrics_for_ids(metrics: DataFrame, ids: int | DataFrame) -> DataFrame:
    """Return exactly one KPI report row for a single id, or for each row of a DataFrame of ids.

    For an unknown id, counts are 0 and all other metrics are null.
    """
    key = metrics.columns[0]
    if not isinstance(ids, DataFrame):
        metrics = metrics.filter(F.col(key) == ids)
        ids = create_literal_df(metrics.sparkSession, [{key: ids}], f"{key} bigint")
    return join_to_one(ids.toDF(key), metrics, key).fillna(
        0, _get_count_columns(metrics)
    )


def _get_count_columns(metrics: DataFrame) -> list[str]:
    return [column for column, data_type in metrics.dtypes[1:] if data_type == "bigint"]


def register_sql_function(
    db: Database, report: Callable[[Database], DataFrame]
) -> DataFrame:
    """Register a report as the SQL table function ``<report>(id)`` and return the full report.

    The function always returns exactly one row: for an unknown id, counts are 0 and all other
    metrics are null. Spark pushes the id predicate down to the table scans.
    """
    name, metrics = report.__name__, report(db)
    (key, _), *columns = metrics.dtypes
    return_schema = ", ".join(f"{column} {data_type}" for column, data_type in columns)
    select_list = ", ".join(
        (
            f"coalesce(max({column}), 0)"
            if column in _get_count_columns(metrics)
            else f"max({column})"
        )
        for column, _ in columns
    )
    metrics.createOrReplaceTempView(f"all_{name}")
    metrics.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) RETURNS TABLE ({return_schema}) "
        f"RETURN SELECT {select_list} FROM all_{name} WHERE {key} = id"
    )
    return metrics


def register_sql_functions(db: Database) -> None:
    """Register a SQL table function for each report in this module, under the report's name."""
    for report in (
        neighborhood_stats,
        agent_kpis,
        agent_kpis_uninflated,
        buyer_activity,
    ):
        register_sql_function(db, report)

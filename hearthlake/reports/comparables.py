"""Comparable sales: recent sales of the most similar homes, used to support asking prices.

Homes are segmented by neighborhood and bedroom count. Within a segment, the distinct floor areas of
sold homes are indexed in order, so the nearest sales to any area are within a few positions of it.
This avoids joining a home to every sale in its segment, however large the segment is.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import (
    top_n_per_group,
    with_running_aggregates,
    sum_before,
)
from hearthlake.reports import summaries
from hearthlake.sources.scratch import materialize


def comparable_sales(
    db: Database, as_of: date = EXPORT_DATE, months: int = 12, n: int = 5
) -> DataFrame:
    """Return, for each on-market home, the ``n`` recent sales in its segment closest in floor area.

    Ties are broken by latest sale date, then lowest id. A home's own sales are excluded, as are
    homes without a neighborhood, a bedroom count or a positive area. ``implied_price`` is the sale
    amount scaled to the home's area.
    """
    homes = (
        db["homes"]
        .dropna(subset=["neighborhood_id", "bedrooms"])
        .filter("area_sqft > 0")
    )
    segment = F.struct("neighborhood_id", "bedrooms").alias("kind")
    homes = homes.select("property_id", segment, "area_sqft")
    listed_homes = materialize(
        homes.join(summaries.on_market(db), "property_id", "left_semi")
    )

    # With at most n sales per home, any 2n sales leave at least n after excluding a home's own.
    newest_first = [F.desc("sale_date"), "transaction_id"]
    start_date = F.add_months(F.lit(as_of), -months)
    recent_sales = db["sale_transactions"].filter(
        F.col("sale_date").between(start_date, as_of)
    )
    latest_sales = top_n_per_group(
        recent_sales.filter("amount > 0"), ["property_id"], newest_first, n
    )
    sales = latest_sales.join(homes, "property_id")
    sales = top_n_per_group(sales, ["kind", "area_sqft"], newest_first, 2 * n)

    closest_sales = _find_closest_sales(listed_homes, sales, n)
    other_sales = F.filter(
        "sales", lambda sale: sale["property_id"] != F.col("property_id")
    )
    ranked = join_to_one(
        listed_homes, closest_sales, ["kind", "area_sqft"], "inner"
    ).select(
        "property_id",
        "area_sqft",
        F.posexplode(F.slice(other_sales, 1, n)).alias("place", "sale"),
    )
    return ranked.selectExpr(
        "property_id",
        "place + 1 AS comp_rank",
        "sale.transaction_id",
        "sale.property_id AS comp_property_id",
        "sale.amount * area_sqft / sale.area_sqft AS implied_price",
    )


def _find_closest_sales(listed_homes: DataFrame, sales: DataFrame, n: int) -> DataFrame:
    """Return the 2n closest ``sales``, nearest first, for each listed segment and floor area."""
    age = (-F.unix_date("sale_date")).alias("age")
    sale = F.struct(age, "transaction_id", "property_id", "amount", "area_sqft").alias(
        "sale"
    )
    keys = ["kind", "area_sqft"]
    has_sales = F.size("sales") > 0
    area_groups = union_all(
        [listed_homes.select(*keys), sales.select(*keys, sale)]
    ).groupBy(*keys)
    area_groups = area_groups.agg(
        F.collect_list("sale").alias("sales"),
        F.bool_or(F.isnull("sale")).alias("is_offered"),
    )
    indexed = with_running_aggregates(
        materialize(area_groups), keys, rung=sum_before(has_sales.cast("bigint"))
    )
    neighbor_index = F.explode(F.sequence(F.col("rung") - n, F.col("rung") + n)).alias(
        "rung"
    )
    probes = indexed.filter("is_offered").select(*keys, neighbor_index)
    sales_by_index = indexed.filter(has_sales).select("kind", "rung", "sales")
    candidates = join_to_one(probes, sales_by_index, ["kind", "rung"], "inner")
    candidates = candidates.select(*keys, F.explode("sales").alias("sale"))
    area_diff = F.abs(F.col("area_sqft") - F.col("sale.area_sqft")).alias("gap")
    sorted_sales = F.sort_array(F.collect_list(F.struct(area_diff, "sale")))["sale"]
    return candidates.groupBy(*keys).agg(F.slice(sorted_sales, 1, 2 * n).alias("sales"))

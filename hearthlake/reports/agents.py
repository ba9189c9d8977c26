"""Reports on agents and agencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.functions.logic import or_zero
from hearthlake.operators.frames import distinct_keys, create_literal_df
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import top_n_per_group, rank_descending
from hearthlake.reports import summaries
from hearthlake.request_log import REASSIGN_AGENT
from hearthlake.schema import REQUEST_LOG


def count_agent_holdings(db: Database) -> DataFrame:
    """Count homes, on-market homes and active listings for each ``agent_id`` in ``homes``."""
    return (
        db.per_key("property_id", _homes_with_active_counts)
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("home_cnt"),
            F.count("active_cnt").alias("on_market_cnt"),
            F.sum("active_cnt").alias("active_cnt"),
        )
    )


def _homes_with_active_counts(db: Database) -> DataFrame:
    homes = db["homes"].filter(F.col("agent_id").isNotNull())
    return homes.join(summaries.active_listings_by_home(db), "property_id", "left")


def idle_agents(db: Database) -> DataFrame:
    """Return agents with spare capacity: those with no homes or at least one off-market home."""
    fully_listed = count_agent_holdings(db).filter(
        F.col("on_market_cnt") == F.col("home_cnt")
    )
    return _agents_except(db, fully_listed)


def idle_agents_strict(db: Database) -> DataFrame:
    """Return agents with no homes on the market."""
    listed_homes = db["homes"].join(summaries.on_market(db), "property_id", "left_semi")
    return _agents_except(db, distinct_keys(listed_homes, "agent_id"))


def _agents_except(db: Database, excluded: DataFrame) -> DataFrame:
    agents = db["agents"].select("agent_id", "name")
    return agents.join(excluded, "agent_id", "left_anti").orderBy("agent_id")


def agent_portfolio(
    db: Database, n: int = 20, agent_id: int | None = None
) -> DataFrame:
    """Return the first ``n`` homes by ``property_id`` for each agent, or only for ``agent_id``."""
    db = db.narrowed("agent_id", agent_id, "homes")
    assigned_homes = db["homes"].filter(F.col("agent_id").isNotNull())
    return top_n_per_group(assigned_homes, ["agent_id"], ["property_id"], n)


def handover_check(
    db: Database,
    handovers: DataFrame | None = None,
    agent_id: int | None = None,
    new_agent_id: int | None = None,
) -> DataFrame:
    """Report, per handover, whether the old agent still exists and both agents' current holdings.

    Args:
        handovers: A DataFrame of ``request_seq``, ``agent_id`` and ``new_agent_id``. Defaults to
            the agent reassignment requests.
        agent_id, new_agent_id: Check this single handover instead. Its ``request_seq`` is null.
    """
    if (agent_id, new_agent_id) != (None, None):
        db = db.narrowed("agent_id", [agent_id, new_agent_id], "agents", "homes")
        request = {"agent_id": agent_id, "new_agent_id": new_agent_id}
        handovers = create_literal_df(db.spark, [request], REQUEST_LOG.ddl)
    elif handovers is None:
        handovers = db.requests(REASSIGN_AGENT)
    handovers = handovers.select("request_seq", "agent_id", "new_agent_id")
    holdings = count_agent_holdings(db)
    old_agent_counts = holdings.select(
        "agent_id", F.col("active_cnt").alias("leftover_active")
    )
    new_agent_counts = holdings.select(
        F.col("agent_id").alias("new_agent_id"),
        F.col("home_cnt").alias("props_with_new"),
    )
    enriched = flag_present(handovers, db.ids("agents"), "remains")
    enriched = join_to_one(
        enriched, old_agent_counts, "agent_id", skewed_like=handovers
    )
    enriched = join_to_one(
        enriched, new_agent_counts, "new_agent_id", skewed_like=handovers
    )
    return enriched.select(
        "request_seq",
        F.col("remains").cast("bigint").alias("old_agent_rows"),
        or_zero("props_with_new"),
        or_zero("leftover_active"),
    )


def agency_league(db: Database) -> DataFrame:
    """Rank agencies by their homes' total sales value and include each one's top-selling agent."""
    agent_metrics = (
        db["homes"]
        .join(summaries.active_listings_by_home(db), "property_id", "left")
        .join(summaries.sales_by_home(db), "property_id", "left")
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("home_cnt"),
            F.count("active_cnt").alias("on_market_cnt"),
            F.sum("sale_cnt").alias("sale_cnt"),
            F.sum("exact_amount_sum").alias("sales_value"),
        )
    )
    metric_columns = [
        or_zero(column) for column in agent_metrics.columns if column != "agent_id"
    ]
    sales_desc_key = F.struct(-F.col("sales_value"), "agent_id")
    agencies = (
        db["agents"]
        .join(agent_metrics, "agent_id", "left")
        .select("agency_name", "agent_id", *metric_columns)
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("agent_cnt"),
            F.count_if(F.col("on_market_cnt") == 0).alias("idle_agent_cnt"),
            F.sum("home_cnt").alias("home_cnt"),
            F.sum("sale_cnt").alias("sale_cnt"),
            F.sum("sales_value").alias("total_sales_value"),
            F.min_by("agent_id", sales_desc_key).alias("top_agent_id"),
        )
    )
    ranked = rank_descending(
        agencies, "total_sales_value", "sales_rank", identity="agency_name"
    )
    return ranked.withColumn(
        "total_sales_value", F.col("total_sales_value").cast("double")
    )

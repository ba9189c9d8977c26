"""Reporting jobs for the tables in a data directory. See ``hearthlake.reports`` for options."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.reports import (
    agents,
    buyers,
    comparables,
    estimates,
    homes,
    kpis,
    mortgages,
    neighborhoods,
    sales,
)
from hearthlake.sources.scratch import frees_scratch
from hearthlake.sources.warehouse import open_database


def top_family_homes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the most expensive family-sized homes in neighborhoods with good schools."""
    return homes.top_family_homes(open_database(spark, data_dir), **options)


def undervalued_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes priced below their neighborhood's mean."""
    return homes.undervalued_homes(open_database(spark, data_dir))


def priciest_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive home in each neighborhood."""
    return homes.priciest_per_neighborhood(open_database(spark, data_dir))


@frees_scratch
def comparable_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the most similar recent sales for each listed home, with their implied prices."""
    return comparables.comparable_sales(open_database(spark, data_dir), **options)


def most_favorited(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the homes favorited by the most buyers, for marketing highlights."""
    return homes.most_favorited(open_database(spark, data_dir), **options)


def favorite_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all homes by the number of buyers who favorited them."""
    return homes.favorite_ranking(open_database(spark, data_dir))


def unlisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes that are not on the market."""
    return homes.unlisted_properties(open_database(spark, data_dir))


def active_listing_count(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count available listings per home, flagging homes that have more than one."""
    return homes.active_listing_count(open_database(spark, data_dir), **options)


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes and listings."""
    return homes.inventory_counts(open_database(spark, data_dir))


def property_by_address(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Look up existing records by address for the homes to be added."""
    return homes.property_by_address(open_database(spark, data_dir), **options)


def property_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing sales, mortgages and listings for the homes to be sold."""
    return homes.property_dossier(open_database(spark, data_dir))


def expensive_neighborhoods(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return neighborhood names with a high mean home price."""
    return neighborhoods.expensive_neighborhoods(
        open_database(spark, data_dir), **options
    )


def neighborhood_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by mean asking price."""
    return neighborhoods.neighborhood_price_rank(open_database(spark, data_dir))


def neighborhood_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply, demand, median price and school quality per neighborhood."""
    return neighborhoods.neighborhood_scorecard(open_database(spark, data_dir))


def buyer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's conversion funnel from favorites to inspections to purchases."""
    return neighborhoods.buyer_funnel(open_database(spark, data_dir))


def idle_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents with no homes or at least one off-market home."""
    return agents.idle_agents(open_database(spark, data_dir))


def idle_agents_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents with no available listings."""
    return agents.idle_agents_strict(open_database(spark, data_dir))


def agent_portfolio(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the first page of each agent's homes."""
    return agents.agent_portfolio(open_database(spark, data_dir), **options)


def handover_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the current portfolios of both agents in each reassignment request."""
    return agents.handover_check(open_database(spark, data_dir), **options)


@frees_scratch
def agency_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by sales value."""
    return agents.agency_league(open_database(spark, data_dir))


def high_budget_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose budget exceeds the mean market price, for premium service."""
    return buyers.high_budget_buyers(open_database(spark, data_dir))


def open_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers with at least one inspection and no purchases."""
    return buyers.open_leads(open_database(spark, data_dir))


def affordable_listings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the available listings within each buyer's budget, and suggest one."""
    return buyers.affordable_listings(open_database(spark, data_dir), **options)


@frees_scratch
def lead_shortlists(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top affordable homes in each open lead's preferred neighborhood."""
    return buyers.lead_shortlists(open_database(spark, data_dir), **options)


@frees_scratch
def competing_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers who compete for the same homes, directly or transitively."""
    return buyers.competing_buyer_groups(open_database(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and month-over-month growth."""
    return sales.monthly_sales_growth(open_database(spark, data_dir))


@frees_scratch
def neighborhood_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and rank per neighborhood."""
    return sales.neighborhood_sales_growth(open_database(spark, data_dir))


def recent_large_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return high-value sales from the last 30 days."""
    return sales.recent_large_sales(open_database(spark, data_dir), **options)


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's days on market and sale-to-list price ratio."""
    return sales.days_on_market(open_database(spark, data_dir))


def duplicate_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find duplicate sales recorded under different IDs."""
    return sales.duplicate_sales(open_database(spark, data_dir), **options)


def sale_request_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sale request is for a listed, unsold home within the buyer's budget."""
    return sales.sale_request_warnings(open_database(spark, data_dir))


def mortgage_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each home's mortgages, joined to the sales of that home to the borrower."""
    return mortgages.mortgage_history(open_database(spark, data_dir), **options)


def multi_mortgage_properties(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the properties with the most mortgages."""
    return mortgages.multi_mortgage_properties(
        open_database(spark, data_dir), **options
    )


def mortgage_balances(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each mortgage's monthly payment and outstanding balance."""
    return mortgages.mortgage_balances(open_database(spark, data_dir), **options)


def reconcile_sales_mortgages(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Check that each sale has its standard mortgage and each mortgage has a matching sale."""
    return mortgages.reconcile_sales_mortgages(
        open_database(spark, data_dir), **options
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate price quantiles per neighborhood and for the whole market."""
    return estimates.approx_price_quantiles(open_database(spark, data_dir), **options)


def approx_neighborhood_reach(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the number of distinct buyers interested in each neighborhood."""
    return estimates.approx_neighborhood_reach(
        open_database(spark, data_dir), **options
    )


def neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices per neighborhood; register the SQL function ``neighborhood_stats(id)``."""
    return kpis.register_sql_function(
        open_database(spark, data_dir), kpis.neighborhood_stats
    )


def agent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's dashboard KPIs; register the SQL function ``agent_kpis(id)``."""
    return kpis.register_sql_function(open_database(spark, data_dir), kpis.agent_kpis)


def agent_kpis_uninflated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent KPIs without double counting; register ``agent_kpis_uninflated(id)`` in SQL."""
    return kpis.register_sql_function(
        open_database(spark, data_dir), kpis.agent_kpis_uninflated
    )


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buyer favorites, visits and spending; register ``buyer_activity(id)`` in SQL."""
    return kpis.register_sql_function(
        open_database(spark, data_dir), kpis.buyer_activity
    )

"""Business cycle pipeline: run all change jobs in order, each on the previous job's output."""

from collections.abc import Callable, Iterator
from datetime import date
from functools import wraps
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.changes.agents import reassign_agents
from hearthlake.changes.homes import discount_price_band, onboard_properties
from hearthlake.changes.listing_guard import enforce_one_active_listing
from hearthlake.changes.listings import purge_stale_listings
from hearthlake.changes.neighborhoods import backfill_neighborhoods
from hearthlake.changes.sales import record_financed_sales, record_sales
from hearthlake.database import Change, Database
from hearthlake.functions.clock import EXPORT_DATE
from hearthlake.operators.frames import create_literal_df, union_all
from hearthlake.schema import AUDIT, AVAILABLE
from hearthlake.session import prefer_hash_joins
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.sources.warehouse import Warehouse

# Row counts reported after every stage: metric name -> (table, SQL predicate).
_METRICS = {
    "total_agents": ("agents", "true"),
    "total_properties": ("homes", "true"),
    "total_listings": ("listings", "true"),
    "total_sales": ("sale_transactions", "true"),
    "total_mortgages": ("mortgages", "true"),
    "total_audit": (AUDIT.name, "true"),
    "active_listings": ("listings", f"status = '{AVAILABLE}'"),
    "without_neighborhood": ("homes", "neighborhood_id IS NULL"),
    "without_agent": ("homes", "agent_id IS NULL"),
}


def run_business_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = EXPORT_DATE,
    request_log: str | None = None,
) -> DataFrame:
    """Run the eight change jobs in order and report market metrics after each.

    Each stage atomically publishes its tables and rejected requests to the warehouse at
    ``out_dir``. Rerunning with the same folder resumes after the last completed stage and
    processes any new requests.
    """
    root = resolve_output_folder(spark, out_dir, "business-cycle")
    warehouse = Warehouse(spark, root, data_dir, request_log=request_log)
    states = [warehouse.starting_point()]
    for job, options in (
        (backfill_neighborhoods, {}),
        (record_financed_sales, {}),
        (discount_price_band, {}),
        (purge_stale_listings, {"as_of": as_of}),
        (enforce_one_active_listing, {}),
        (record_sales, {}),
        (onboard_properties, {}),
        (reassign_agents, {}),
    ):
        stage = _with_refreshed_id_counters(job)
        with prefer_hash_joins(spark):
            if hasattr(job, "pending"):
                states.append(warehouse.serve(stage).db)
            else:
                states.append(warehouse.run(job.__name__, stage, **options).db)
    return _compute_market_metrics(spark, states)


def _with_refreshed_id_counters(job: Callable[..., Change]) -> Callable[..., Change]:
    """Wrap the job so that new IDs continue from the maximum IDs present when it starts."""

    @wraps(job)
    def wrapper(db: Database, **options) -> Change:
        return job(db.with_base_counters_reset(), **options)

    return wrapper


def _compute_market_metrics(spark: SparkSession, states: list[Database]) -> DataFrame:
    """Compute metrics per state. A table version shared by consecutive states is counted once."""

    def iter_metric_flags(table: str) -> Iterator[DataFrame]:
        flag_exprs = [
            f"{predicate} AS {name}"
            for name, (source, predicate) in _METRICS.items()
            if source == table
        ]
        versions = enumerate(state[table] for state in states)
        for _, group in groupby(versions, lambda version: set(version[1].inputFiles())):
            stages, (table_df, *_) = zip(*group)
            yield table_df.selectExpr(
                f"{stages[0]} AS since", f"{stages[-1]} AS until", *flag_exprs
            )

    tables = dict.fromkeys(table for table, _ in _METRICS.values())
    all_stages_df = create_literal_df(
        spark, [{"since": 0, "until": len(states) - 1}], "since int, until int"
    )
    flags_df = union_all(
        [all_stages_df, *(df for table in tables for df in iter_metric_flags(table))]
    )
    counts_df = flags_df.groupBy("since", "until").agg(
        *(F.count_if(name).alias(name) for name in _METRICS)
    )
    by_stage = counts_df.withColumn(
        "stage", F.explode(F.sequence("since", "until"))
    ).groupBy("stage")
    return by_stage.agg(*(F.sum(name).alias(name) for name in _METRICS))

"""Check whether an agent has an available listing at the time of their retirement request.

Opening or closing a listing records a delta of +1 or -1 for the agent assigned to the home. Each
delta also applies to that agent's successors from the time of the handover. A retirement is
rejected if the agent's running total is positive at request time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.listing_guard import get_initial_slot_holders, build_slot_events
from hearthlake.database import Database
from hearthlake.operators.exclusion import CLAIM, HOLD, with_release_times
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.graphs import find_roots
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import (
    max_before,
    with_running_aggregates,
    sum_before,
)
from hearthlake.plans.replay.market import MarketResult
from hearthlake.request_log import MIN_SEQ, is_successful
from hearthlake.sources.scratch import materialize, with_known_size


def find_rejected_retirements(
    db: Database, retirements: DataFrame, departures: DataFrame, market: MarketResult
) -> DataFrame:
    """Return the ``request_seq`` of each retirement whose agent still has an available listing."""
    if retirements.isEmpty():
        return retirements.select("request_seq")
    retirees = distinct_keys(retirements, "agent_id")
    next_retirees = materialize(_find_next_retirees(departures, retirees))
    relevant_agents = union_all([retirees, next_retirees.select("agent_id")]).distinct()

    pending_deltas = materialize(
        _compute_agent_listing_deltas(db, market, relevant_agents)
    )
    event_dfs = [
        retirements.selectExpr("agent_id", "request_seq AS seq", "true AS asks")
    ]
    while not pending_deltas.isEmpty():
        event_dfs.append(join_to_one(pending_deltas, retirees, "agent_id", "left_semi"))
        propagated = join_to_one(
            pending_deltas, next_retirees, "agent_id", "inner"
        ).select(
            F.col("retiree").alias("agent_id"),
            F.greatest("seq", "arrival").alias("seq"),
            "delta",
        )
        pending_deltas = materialize(_sum_deltas(propagated, "agent_id"))

    events = union_all([*event_dfs, pending_deltas]).groupBy("agent_id", "seq")
    events = events.agg(F.sum("delta").alias("delta"), F.max("asks").alias("asks"))
    balances = with_running_aggregates(
        events, ["agent_id", "seq"], balance=sum_before(F.col("delta"), ["agent_id"])
    )
    return balances.filter(F.col("asks") & (F.col("balance") > 0)).selectExpr(
        "seq AS request_seq"
    )


def _find_next_retirees(departures: DataFrame, retirees: DataFrame) -> DataFrame:
    """Find the next ``retiree`` to receive each departing agent's homes, and when (``arrival``)."""
    edges = flag_present(departures, retirees.toDF("heir"), "is_last")
    chains = find_roots(
        edges.withColumns(
            {
                "node": F.col("agent_id"),
                "parent": F.when(~F.col("is_last"), F.col("heir")),
            }
        )
    )
    last_edges = chains.filter("is_last").selectExpr(
        "root", "heir AS retiree", "left_at AS arrival"
    )
    return join_to_one(chains.select("agent_id", "root"), last_edges, "root", "inner")


def _compute_agent_listing_deltas(
    db: Database, market: MarketResult, agents: DataFrame
) -> DataFrame:
    """Return changes in the available listing count of the homes assigned to each of ``agents``."""
    assignments = union_all(
        [
            db["homes"].select(
                "property_id", "agent_id", F.lit(MIN_SEQ).alias("request_seq")
            ),
            market.homes.select("property_id", "agent_id", "request_seq"),
        ]
    ).toDF("slot", "agent_id", "seq")
    relevant_assignments = join_to_one(assignments, agents, "agent_id", "left_semi")
    slots = materialize(distinct_keys(relevant_assignments, "slot"))

    slot_assignments = join_to_one(assignments, slots, "slot", "left_semi").select(
        "slot", "seq", F.struct("seq", "agent_id").alias("assigned")
    )
    history = with_running_aggregates(
        with_known_size(
            union_all(
                [slot_assignments, _compute_availability_deltas(db, market, slots)]
            )
        ),
        ["slot", "seq", F.asc_nulls_first("delta")],
        open_before=sum_before(F.col("delta"), ["slot"]),
        holder=max_before(F.col("assigned"), ["slot"]),
    )
    # A reassignment transfers the open listings from the previous agent to the new one.
    agent_deltas = F.array(
        _agent_delta_struct(
            "holder.agent_id", F.coalesce("delta", -F.col("open_before"))
        ),
        _agent_delta_struct("assigned.agent_id", F.col("open_before")),
    )
    return _sum_deltas(
        history.select("seq", F.inline(agent_deltas)).dropna(), "agent_id"
    )


def _agent_delta_struct(agent_col: str, delta: Column) -> Column:
    return F.struct(F.col(agent_col).alias("agent_id"), delta.alias("delta"))


def _compute_availability_deltas(
    db: Database, market: MarketResult, slots: DataFrame
) -> DataFrame:
    """Return deltas per slot: +1 when a listing becomes available and -1 when it no longer is."""
    events = build_slot_events(market.puts.filter(is_successful())).unionByName(
        market.side_events
    )
    events = union_all(
        [
            join_to_one(events, slots, "slot", "left_semi"),
            get_initial_slot_holders(db, slots),
        ]
    )
    intervals = with_release_times(with_known_size(events)).filter(
        F.col("action").isin(HOLD, CLAIM)
    )
    deltas = F.stack(
        F.lit(2), F.coalesce("seq", F.lit(MIN_SEQ)), F.lit(1), "until", F.lit(-1)
    )
    return _sum_deltas(intervals.select("slot", deltas.alias("seq", "delta")), "slot")


def _sum_deltas(deltas: DataFrame, key: str) -> DataFrame:
    net_deltas = deltas.groupBy(key, "seq").agg(F.sum("delta").alias("delta"))
    return net_deltas.filter(F.col("delta") != 0)

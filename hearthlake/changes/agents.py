"""Agent handovers: remove an agent and reassign their homes to a successor.

A handover is rejected if the successor is unknown or has already left. An agent who names
themselves as successor retires and leaves their homes unassigned, which is rejected while any of
those homes is on the market. Handovers form chains, since a successor may also leave. Connected
components of requests that fit in one task are resolved in a single pass; larger ones are resolved
by pointer doubling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.handover_groups import (
    ACTIVE_LISTINGS,
    COUNTS,
    UNKNOWN_REPLACEMENT,
    resolve_handover_groups,
    split_by_group_size,
)
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Edit
from hearthlake.errors import require_empty
from hearthlake.functions.logic import is_true, or_zero
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.graphs import find_roots
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.reports.agents import count_agent_holdings
from hearthlake.request_log import (
    ACCEPTED,
    MIN_SEQ,
    REASSIGN_AGENT,
    get_rejected_requests,
    is_successful,
)
from hearthlake.sources.scratch import materialize


@request_handler(REASSIGN_AGENT)
def reassign_agents(db: Database) -> Change:
    """Process handover requests: reassign the homes and delete the departing agents.

    The outcomes report how many homes each request moved, including those from earlier handovers.
    """
    decisions, successions = settle_handovers(db, get_handover_requests(db))
    final_agents = successions.select("agent_id", "final_agent_id")
    require_empty(
        distinct_keys(final_agents, "final_agent_id")
        .toDF("agent_id")
        .join(final_agents, "agent_id", "left_semi"),
        "Homes would pass to a removed agent",
    )
    reassignment = Edit(
        assignments={"agent_id": F.col("final_agent_id")}, using=final_agents
    )
    moved_counts = successions.selectExpr(
        "left_at AS request_seq", "home_cnt AS homes_moved"
    )
    outcomes = decisions.join(moved_counts, "request_seq", "left")
    return Change(
        edited={
            "homes": [reassignment],
            "agents": [Edit(using=final_agents.select("agent_id"))],
        },
        outcomes=outcomes.select("request_seq", "outcome", or_zero("homes_moved")),
        rejected=get_rejected_requests(decisions),
        decided=decisions,
    )


def resolve_agent_reassignments(db: Database) -> DataFrame:
    """Return the final agent and handover count for each home that pending requests would move."""
    db = db.with_tables(change_requests=reassign_agents.pending(db))
    _, successions = settle_handovers(db, get_handover_requests(db))
    homes = db["homes"].select("property_id", "agent_id")
    return join_to_one(homes, successions, "agent_id", "inner").select(
        "property_id",
        F.col("agent_id").alias("first_agent_id"),
        "final_agent_id",
        "handover_cnt",
    )


def settle_handovers(db: Database, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the requests with their outcomes, and each departing agent's resolved successor chain."""
    holdings = count_agent_holdings(db).select("agent_id", *COUNTS)
    small_groups, large_groups = split_by_group_size(calls)
    if large_groups is None:
        return resolve_handover_groups(small_groups, holdings)
    holdings = materialize(holdings)
    decisions, successions = zip(
        resolve_handover_groups(small_groups, holdings),
        _resolve_by_pointer_doubling(large_groups, holdings),
    )
    return union_all(decisions), union_all(successions)


def _resolve_by_pointer_doubling(
    calls: DataFrame, holdings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve groups of any size without loading a whole group into one task.

    Whether a retirement is blocked depends on the homes reassigned to the agent before it, and
    therefore on earlier outcomes. Blocked retirements are estimated from direct handovers and then
    verified. Each iteration corrects at least the earliest wrong estimate, and one is usually enough.
    """

    def get_departures_with_counts(accepted: DataFrame) -> DataFrame:
        return (
            get_agent_departures(accepted)
            .join(holdings, "agent_id", "left")
            .fillna(0, COUNTS)
        )

    estimated_departures = get_departures_with_counts(calls.filter("heir_known"))
    while True:
        decisions = decide_handovers(
            calls, _find_blocked_retirements(calls, holdings, estimated_departures)
        )
        successions = resolve_successor_chains(
            get_departures_with_counts(decisions.filter(is_successful())), COUNTS
        )
        if retirements_converged(
            decisions, _find_blocked_retirements(calls, holdings, successions)
        ):
            return decisions, successions
        # Propagate listed homes past all retirements to correct a whole chain in one iteration.
        handovers = decisions.filter(is_successful() & ~is_retirement())
        estimated_departures = resolve_successor_chains(
            get_departures_with_counts(handovers), COUNTS
        )


def _find_blocked_retirements(
    calls: DataFrame, holdings: DataFrame, departures: DataFrame
) -> DataFrame:
    """Find retirements requested after the agent first holds or receives a home on the market."""
    on_market = F.col("on_market_cnt") > 0
    initial = holdings.filter(on_market).select(
        "agent_id", F.lit(MIN_SEQ).alias("since")
    )
    inherited = departures.filter(on_market).selectExpr(
        "heir AS agent_id", "left_at AS since"
    )
    blocked_agents = (
        union_all([initial, inherited])
        .groupBy("agent_id")
        .agg(F.min("since").alias("since"))
    )
    retirements = join_to_one(
        calls.filter(is_retirement()), blocked_agents, "agent_id", "inner"
    )
    return retirements.filter(F.col("since") < F.col("request_seq")).select(
        "request_seq"
    )


def is_retirement() -> Column:
    return F.col("agent_id") == F.col("new_agent_id")


def get_handover_requests(db: Database) -> DataFrame:
    """Return handover requests with ``heir_known``, which flags whether the successor exists."""
    requests = db.requests(REASSIGN_AGENT)
    return materialize(
        flag_present(requests, db.ids("agents", "new_agent_id"), "heir_known")
    )


def decide_handovers(calls: DataFrame, blocked_retirements: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request, given the ``request_seq`` of the blocked retirements.

    An eligible request is accepted unless an earlier accepted request removed its successor. Each
    request is linked to the earlier one most likely to determine its outcome, so outcomes alternate
    along the dependency chain. Requests whose outcome contradicts the rule are relinked until all
    are consistent. The first iteration finalizes requests with no dependencies or dependents.
    """
    seq = F.col("request_seq")
    is_eligible = F.col("heir_known") & ~F.col("blocked")
    successor_removed = is_true(F.col("heir_left_at") < seq)
    calls = flag_present(calls, blocked_retirements, "blocked", unique=True)
    tentative = calls.withColumn("passes", is_eligible)
    finalized = []
    while True:
        departures = (
            tentative.filter(is_eligible)
            .groupBy(F.col("agent_id").alias("new_agent_id"))
            .agg(
                F.min(seq).alias("heir_asked_at"),
                F.min(F.when(F.col("passes"), seq)).alias("heir_left_at"),
            )
        )
        checked = materialize(join_to_one(tentative, departures, "new_agent_id"))
        if checked.filter(
            is_eligible & (F.col("passes") == successor_removed)
        ).isEmpty():
            break
        parent_seq = F.when(successor_removed, F.col("heir_left_at")).otherwise(
            F.col("heir_asked_at")
        )
        has_dependency = F.col("heir_known") & is_true(parent_seq < seq)
        edges = checked.filter(has_dependency & is_eligible)
        if not finalized:
            successors = (
                checked.filter(has_dependency)
                .selectExpr("new_agent_id AS agent_id")
                .distinct()
            )
            checked = materialize(flag_present(checked, successors, "decides"))
            in_chain = has_dependency | (is_eligible & F.col("decides"))
            finalized = [checked.filter(~in_chain)]
            checked = checked.filter(in_chain)
        depths = find_roots(edges.select(seq.alias("node"), parent_seq.alias("parent")))
        rejected_seqs = depths.filter(F.col("depth") % 2 == 1).selectExpr(
            "node AS request_seq"
        )
        tentative = flag_present(
            checked.select(*calls.columns), rejected_seqs, "fails", unique=True
        )
        tentative = tentative.select(
            *calls.columns, (is_eligible & ~F.col("fails")).alias("passes")
        )
    outcome = (
        F.when(~F.col("heir_known") | successor_removed, UNKNOWN_REPLACEMENT)
        .when(F.col("blocked"), ACTIVE_LISTINGS)
        .otherwise(ACCEPTED)
    )
    return union_all([*finalized, checked]).select(
        *calls.columns, outcome.alias("outcome")
    )


def retirements_converged(decisions: DataFrame, blocked_retirements: DataFrame) -> bool:
    """Check whether another iteration with ``blocked_retirements`` would give the same outcomes."""
    retirements = decisions.filter(
        is_retirement() & (F.col("outcome") != UNKNOWN_REPLACEMENT)
    )
    compared = flag_present(
        retirements, blocked_retirements, "blocked_now", unique=True
    )
    return compared.filter(F.col("blocked") != F.col("blocked_now")).isEmpty()


def get_agent_departures(accepted: DataFrame) -> DataFrame:
    """Return the sequence number and successor of each agent's first accepted request.

    The columns are named ``left_at`` and ``heir``. ``heir`` is null for a retirement.
    """
    successor_id = F.when(~is_retirement(), F.col("new_agent_id"))
    return (
        accepted.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.min("request_seq").alias("left_at"),
            F.min_by(successor_id, "request_seq").alias("heir"),
        )
    )


def resolve_successor_chains(departures: DataFrame, count_cols: list[str]) -> DataFrame:
    """Add ``final_agent_id`` and ``handover_cnt``, accumulating ``count_cols`` along each chain."""
    # Wrap the ids in structs so a retirement's null successor is treated as an ordinary root.
    edge_exprs = ["struct(agent_id AS id) AS node", "struct(heir AS id) AS parent"]
    chains = find_roots(departures.selectExpr("*", *edge_exprs), count_cols)
    return chains.selectExpr(
        *departures.columns, "root.id AS final_agent_id", "depth AS handover_cnt"
    )


def with_final_agents(
    homes: DataFrame, successions: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Set each home's ``agent_id`` to the final agent in its handover chain."""
    final_agents = successions.select(
        "agent_id", F.struct("final_agent_id").alias("end")
    )
    agent_id = F.when(F.col("end").isNull(), F.col("agent_id")).otherwise(
        F.col("end.final_agent_id")
    )
    joined = join_to_one(homes, final_agents, "agent_id", skewed_like=skewed_like)
    return joined.withColumn("agent_id", agent_id).select(*homes.columns)

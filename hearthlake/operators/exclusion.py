"""Mutual exclusion over an ordered event log, where each slot allows one holder at a time.

Events have the columns ``slot``, ``member``, ``seq`` and ``action``. ``seq`` defines their order,
and is unique within a slot and among claims and probes. It is null for ``HOLD``, which sorts first.

======= ==============================================================================
HOLD    The member is an initial holder of the slot. A slot may have several.
CLAIM   The member acquires the slot, unless another member holds it.
PROBE   Rejected whenever a claim would be, but never acquires the slot.
RELEASE The member releases the slot, if it holds it.
CLEAR   All members release the slot.
======= ==============================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import union_all
from hearthlake.operators.graphs import find_roots
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import (
    top_n_per_group,
    max_before,
    min_before,
    with_running_aggregates,
)
from hearthlake.sources.scratch import materialize

HOLD = "hold"
CLAIM = "claim"
PROBE = "probe"
RELEASE = "release"
CLEAR = "clear"

MAX_SEQ = 2**63 - 1

# Maximum number of events per slot to collect into an array and replay in a single task.
FOLD_LIMIT = 1000


def refused_claims(events: DataFrame, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Return the ``seq`` of each claim or probe rejected because another member holds its slot.

    Slots with few events need one shuffle. Hot slots are also resolved exactly, but across many
    tasks, with an iteration count logarithmic in the number of holder changes.
    """
    events = materialize(events.select("slot", "member", "seq", "action"))
    hot_slots = (
        events.groupBy("slot")
        .count()
        .filter(F.col("count") > fold_limit)
        .select("slot")
    )
    if hot_slots.isEmpty():
        return _find_rejected_by_fold(events)
    hot_slots = materialize(hot_slots)
    cold_rejected = _find_rejected_by_fold(
        join_to_one(events, hot_slots, "slot", "left_anti")
    )
    return cold_rejected.union(
        _find_rejected_by_chaining(join_to_one(events, hot_slots, "slot", "left_semi"))
    )


def with_release_times(events: DataFrame) -> DataFrame:
    """Add ``until``, when the member next releases the slot, and the slot's ``next_claim``."""
    seq_desc = F.desc_nulls_last("seq")
    with_member_times = with_running_aggregates(
        events,
        ["slot", "member", seq_desc],
        _released=min_before(_seq_of(RELEASE), ["slot", "member"]),
    )
    with_slot_times = with_running_aggregates(
        with_member_times,
        ["slot", seq_desc, "member"],
        _cleared=min_before(_seq_of(CLEAR), ["slot"]),
        next_claim=min_before(_seq_of(CLAIM), ["slot"]),
    )
    until = F.least("_released", "_cleared", F.lit(MAX_SEQ))
    return with_slot_times.withColumn("until", until).drop("_released", "_cleared")


def _is_action(*actions: str) -> Column:
    return F.col("action").isin(*actions)


def _seq_of(action: str) -> Column:
    return F.when(_is_action(action), F.col("seq"))


def _find_rejected_by_fold(events: DataFrame) -> DataFrame:
    def apply_event(state: Column, event: Column) -> Column:
        action = event["action"]
        holders = state["holders"]
        other_holders = F.array_remove(holders, event["member"])
        is_rejected = action.isin(CLAIM, PROBE) & (F.size(other_holders) > 0)
        holders = (
            F.when(is_rejected | (action == PROBE), holders)
            .when(action == RELEASE, other_holders)
            .when(action == CLEAR, empty)
            .otherwise(F.array_append(other_holders, event["member"]))
        )
        rejected = F.when(is_rejected, F.array_append(state["refused"], event["seq"]))
        return F.struct(
            holders.alias("holders"),
            rejected.otherwise(state["refused"]).alias("refused"),
        )

    empty = F.array().cast("array<bigint>")
    history = F.sort_array(F.collect_list(F.struct("seq", "action", "member")))
    final_state = F.aggregate(
        "history", F.struct(empty.alias("holders"), empty.alias("refused")), apply_event
    )
    histories = events.groupBy("slot").agg(history.alias("history"))
    return histories.select(F.explode(final_state["refused"]).alias("seq"))


def _find_rejected_by_chaining(events: DataFrame) -> DataFrame:
    """Compute each slot's holding intervals and reject other members' requests within them.

    Only the last two initial holders to release matter. Until one of them releases, every claim
    and probe is rejected; after that, the slot never has more than one holder.
    """
    timed_events = with_release_times(events)
    initial_holders = top_n_per_group(
        timed_events.filter(_is_action(HOLD)),
        ["slot"],
        [F.desc("until"), "member"],
        2,
        "place",
    )
    longest_holders = initial_holders.filter(F.col("place") == 1)
    second_longest_holders = initial_holders.filter(F.col("place") == 2)
    tenure = F.struct("until", "member").alias("tenure")
    timeline = union_all(
        [
            second_longest_holders.select(
                "slot", "member", F.col("until").alias("shared_until")
            ),
            longest_holders.select("slot", "member", tenure),
            _find_granted_claims(timed_events, longest_holders).select(
                "slot", "member", "seq", tenure
            ),
            timed_events.filter(_is_action(CLAIM, PROBE)).select(
                "slot", "member", "seq", "action"
            ),
        ]
    )
    slot_states = with_running_aggregates(
        timeline,
        ["slot", "seq", "member", "action"],
        held=max_before(F.col("tenure"), ["slot"]),
        shared=max_before(F.col("shared_until"), ["slot"]),
    )
    held_by_other = (F.col("held.until") > F.col("seq")) & (
        F.col("held.member") != F.col("member")
    )
    is_rejected = held_by_other | (F.col("shared") > F.col("seq"))
    return slot_states.filter(_is_action(CLAIM, PROBE) & is_rejected).select("seq")


def _find_granted_claims(
    timed_events: DataFrame, longest_holders: DataFrame
) -> DataFrame:
    """Return the claims that acquire a free slot.

    After a claim is granted, the next one granted is the first claim after its release. This links
    claims into chains; the granted ones form the chain that starts when the slot is first free.
    """
    successors = timed_events.filter(_is_action(RELEASE, CLEAR)).select(
        "slot", F.col("seq").alias("until"), F.col("next_claim").alias("parent")
    )
    claims = timed_events.filter(_is_action(CLAIM)).select(
        "slot", "member", "until", F.col("seq").alias("node")
    )
    releases = longest_holders.select("slot", "until").join(
        successors, ["slot", "until"], "left"
    )
    was_held = F.col("until").isNotNull()
    first_granted = (
        claims.groupBy("slot")
        .agg(F.min("node").alias("node"))
        .join(releases, "slot", "left")
        .select(
            F.when(was_held, F.col("parent")).otherwise(F.col("node")).alias("node")
        )
        .dropna()
    )
    linked = join_to_one(claims, successors, ["slot", "until"])
    flagged = flag_present(linked, first_granted, "weight", skewed_like=claims)
    chains = find_roots(
        flagged.withColumn("weight", F.col("weight").cast("bigint")), ["weight"]
    )
    return chains.filter(F.col("weight") > 0).withColumnRenamed("node", "seq")

"""Resolve conflicts in an ordered log of members moving between slots, each with one holder at most.

A rejected move has no effect; an accepted move releases the member's previous slot. Move schema:

====== ===============================================================================
seq    Unique sequence number; null for the member's initial assignment.
member The member being moved.
slot   Target slot; null for no slot.
holds  Whether the member claims the slot. It is ``TAKEN`` while another holds it.
closed Whether the slot is ``CLOSED`` to members that are not already in it.
====== ===============================================================================

Members can affect each other only if they are connected through slots that they hold or claim.
Connected groups with few moves are replayed in a single task. Larger groups are resolved by
distributed fixed-point iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.exclusion import CLAIM, HOLD, PROBE, RELEASE, refused_claims
from hearthlake.operators.graphs import connected_components
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import (
    max_before,
    min_before,
    with_running_aggregates,
)
from hearthlake.sources.scratch import materialize

TAKEN = "taken"
CLOSED = "closed"

# Maximum number of moves per group to collect into an array and replay in a single task.
GROUP_LIMIT = 2000


def find_rejected_moves(moves: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return each rejected move's ``seq`` and ``refusal``; ``TAKEN`` overrides ``CLOSED``."""
    moves = materialize(moves.select("seq", "member", "slot", "holds", "closed"))
    grouped = materialize(_with_groups(moves))
    large_groups = (
        grouped.groupBy("group")
        .count()
        .filter(F.col("count") > group_limit)
        .select("group")
    )
    if large_groups.isEmpty():
        return _find_rejected_by_fold(grouped)
    large_groups = materialize(large_groups)
    small_group_rejections = _find_rejected_by_fold(
        join_to_one(grouped, large_groups, "group", "left_anti")
    )
    large_group_moves = join_to_one(grouped, large_groups, "group", "left_semi").select(
        *moves.columns
    )
    return small_group_rejections.union(
        _find_rejected_by_fixed_point(large_group_moves)
    )


def _with_groups(moves: DataFrame) -> DataFrame:
    """Add a ``group`` key: the member's lowest connected slot, or the member if there is none."""
    claims = moves.filter("holds").select("member", "slot")
    min_slots = materialize(claims.groupBy("member").agg(F.min("slot").alias("node")))
    edges = join_to_one(claims, min_slots, "member").selectExpr(
        "slot AS a", "node AS b"
    )
    roots = join_to_one(min_slots, connected_components(edges), "node")
    roots = roots.select("member", F.coalesce("root", "node").alias("root"))
    isolated_member = F.when(F.col("root").isNull(), F.col("member")).alias("member")
    return join_to_one(moves, roots, "member").withColumn(
        "group", F.struct("root", isolated_member)
    )


def _find_rejected_by_fold(moves: DataFrame) -> DataFrame:
    def apply_move(state: Column, move: Column) -> Column:
        """Apply or reject a move and return the new state.

        ``places`` tracks the last accepted move of each member holding a slot or in a closed one.
        """
        member = move["member"]
        occupants = F.filter(
            state["places"], lambda entry: entry["slot"] == move["slot"]
        )
        is_taken = F.exists(
            occupants, lambda entry: entry["holds"] & (entry["member"] != member)
        )
        reject_reason = (
            F.when(move["seq"].isNull(), None)
            .when(move["holds"] & is_taken, TAKEN)
            .when(
                move["closed"] & ~F.array_contains(occupants["member"], member), CLOSED
            )
        )
        other_entries = F.filter(
            state["places"], lambda entry: entry["member"] != member
        )
        should_track = move["holds"] | move["closed"]
        entries = F.when(should_track, F.array_append(other_entries, move)).otherwise(
            other_entries
        )
        rejected = F.array_append(
            state["refused"], move.withField("refusal", reject_reason)
        )
        accepted_state = F.when(
            reject_reason.isNull(), state.withField("places", entries)
        )
        return accepted_state.otherwise(state.withField("refused", rejected))

    null_reason = F.lit(None).cast("string").alias("refusal")
    move = F.struct("seq", "member", "slot", "holds", "closed", null_reason)
    logs = moves.groupBy("group").agg(F.sort_array(F.collect_list(move)).alias("log"))
    empty_log = F.array().cast(logs.schema["log"].dataType.simpleString())
    final_state = F.aggregate(
        "log",
        F.struct(empty_log.alias("places"), empty_log.alias("refused")),
        apply_move,
    )
    return logs.select(F.inline(final_state["refused"])).select("seq", "refusal")


def _find_rejected_by_fixed_point(moves: DataFrame) -> DataFrame:
    """Assume that all moves are accepted, then iterate until the rejections converge.

    The estimate determines only when members release a slot. Given that, each slot is resolved
    exactly regardless of contention, so an extra iteration is needed only for each rejection that
    cascades to a different slot.
    """
    reject_reason = F.col("refusal")
    estimate = moves.withColumn("refusal", F.lit(None).cast("string"))
    while True:
        accepted_move = F.when(reject_reason.isNull(), F.struct("seq", "slot", "holds"))
        history = with_running_aggregates(
            estimate, ["member", "seq"], last=max_before(accepted_move, ["member"])
        )
        reverse_order = ["member", F.desc_nulls_last("seq")]
        history = with_running_aggregates(
            history, reverse_order, next=min_before(accepted_move, ["member"])
        )
        is_blocked = F.expr("closed AND seq IS NOT NULL AND NOT `last`.slot <=> slot")
        action = (
            F.when(F.col("seq").isNull(), HOLD).when(is_blocked, PROBE).otherwise(CLAIM)
        )
        claims = history.filter("holds").select(
            "slot", "member", "seq", action.alias("action")
        )
        ended_holds = history.filter(
            "holds AND NOT (`next`.holds AND `next`.slot = slot)"
        )
        releases = ended_holds.select(
            "slot", "member", "next.seq", F.lit(RELEASE)
        ).distinct()

        flagged = flag_present(
            history, refused_claims(claims.union(releases)), TAKEN, unique=True
        )
        new_reason = F.when(F.col(TAKEN), TAKEN).when(is_blocked, CLOSED)
        has_changed = (~new_reason.eqNullSafe(reject_reason)).alias("corrected")
        estimate = materialize(
            flagged.select(*moves.columns, new_reason.alias("refusal"), has_changed)
        )
        if estimate.filter("corrected").isEmpty():
            return estimate.filter(reject_reason.isNotNull()).select("seq", "refusal")

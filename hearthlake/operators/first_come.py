"""First-come, first-served slot allocation, granting each slot at most once.

A turn is an all-or-nothing request for a set of slots. It wins unless an earlier winner holds one
of them. A rejected turn acquires nothing, so dependency chains can be arbitrarily long. Each
iteration grants the turns that are first for all their slots and rejects all that conflict with
them, regardless of contention. Most inputs converge in a few iterations. Further iterations resolve
the remaining long chains in batches.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.exclusion import FOLD_LIMIT
from hearthlake.operators.frames import union_all
from hearthlake.operators.graphs import connected_components
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.sources.scratch import materialize

# Iterations after which computing connected components of the remaining turns is worth the cost.
PLAIN_PASSES = 4


def select_winning_claims(claims: DataFrame, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Return the claims of the winning turns, at most one per slot, with all columns preserved.

    Args:
        claims: One row per ``turn`` (a sequence number) and ``slot`` that it requests.
        fold_limit: Maximum number of turns in a chain that one task processes per iteration.
    """
    claims, groups = materialize(claims), None
    granted = [claims.limit(0)]
    for iteration in count():
        if claims.isEmpty():
            return union_all(granted)
        winners = _find_turns_first_in_all_slots(claims)
        if iteration >= PLAIN_PASSES:
            groups = groups or _group_connected_turns(claims)
            winners = winners.union(_resolve_next_batch(claims, groups, fold_limit))
        granted.append(materialize(claims.join(winners, "turn", "left_semi")))
        resolved = join_to_one(claims, granted[-1].select("slot"), "slot", "left_semi")
        claims = materialize(claims.join(resolved.select("turn"), "turn", "left_anti"))


def _find_turns_first_in_all_slots(claims: DataFrame) -> DataFrame:
    first_turns = claims.groupBy("slot").agg(F.min("turn").alias("turn"))
    blocked_counts = claims.select("turn", F.lit(1).alias("slots")).union(
        first_turns.select("turn", F.lit(-1))
    )
    blocked_counts = blocked_counts.groupBy("turn").agg(F.sum("slots").alias("slots"))
    return blocked_counts.filter(F.col("slots") == 0).select("turn")


def _group_connected_turns(claims: DataFrame) -> DataFrame:
    """Return the ``group`` of each turn connected to an earlier one through shared slots."""
    first_turns = claims.groupBy("slot").agg(F.min("turn").alias("b"))
    conflict_edges = join_to_one(
        claims.selectExpr("slot", "turn AS a"), first_turns, "slot"
    )
    return connected_components(conflict_edges).toDF("turn", "group")


def _resolve_next_batch(claims: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """Return the winners among each group's earliest pending turns, which depend on no others."""

    def apply_turn(winners: Column, turn: Column) -> Column:
        has_conflict = F.arrays_overlap(F.flatten(winners["slots"]), turn["slots"])
        return F.when(has_conflict, winners).otherwise(F.array_append(winners, turn))

    turns = claims.groupBy("turn").agg(F.collect_list("slot").alias("slots"))
    turns = turns.join(groups, "turn", "left").withColumn(
        "group", F.coalesce("group", "turn")
    )
    batch = F.sort_array(F.collect_list(F.struct("turn", "slots"))).alias("stretch")
    batches = (
        top_n_per_group(turns, ["group"], ["turn"], length).groupBy("group").agg(batch)
    )
    batch_winners = F.aggregate("stretch", F.array(F.get("stretch", 0)), apply_turn)
    return batches.select(F.explode(batch_winners["turn"]).alias("turn"))

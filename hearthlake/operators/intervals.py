"""Finding the minimum value over the intervals that cover a point, without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import materialize


def min_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, on: str, value: str, levels: int
) -> DataFrame:
    """Return the minimum ``value`` of the intervals covering each ``tick`` in ``points``.

    Points match only intervals with the same join key ``on``. Intervals are half-open,
    ``[since, until)``, with both bounds between 0 and ``2 ** levels``. Ticks with no covering
    interval are omitted.

    As in a segment tree, intervals are split into aligned power-of-two cells, and identical cells
    are merged. Each point then looks up one cell per level, however many intervals overlap.
    """
    by_level = intervals.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(levels)))
    )
    start = F.expr("-shiftright(-since, level)")
    end = F.expr("shiftright(until, level)")
    boundary_cells = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    segments = by_level.filter(start < end).withColumn(
        "cell", F.explode(F.array_compact(boundary_cells))
    )
    cells = materialize(
        segments.groupBy(on, "level", "cell").agg(F.min(value).alias(value))
    )

    levels_by_key = cells.groupBy(on).agg(F.collect_set("level").alias("levels"))
    probes = (
        join_to_one(points, levels_by_key, on, "inner")
        .select(on, "tick", F.explode("levels").alias("level"))
        .withColumn("cell", F.expr("shiftright(tick, level)"))
    )
    covering = join_to_one(probes, cells, [on, "level", "cell"], "inner")
    return covering.groupBy("tick").agg(F.min(value).alias(value))

"""Generate positions for ranked list lookups, so that joins match only the required entries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.ordering import top_n_per_group
from hearthlake.sources.scratch import with_known_size

# Maximum number of positions that one row is exploded into in a single task.
_BLOCK = 10_000


def expand_positions(rows: DataFrame, key_col: str, count: Column) -> DataFrame:
    """Explode each row into ``count`` positions (at least one), starting at its ``position``.

    Long ranges are split into blocks and repartitioned before they are exploded.
    """
    blocks = (
        rows.withColumn("_last", F.col("position") + count - 1)
        .withColumn(
            "position", F.explode(F.sequence("position", "_last", F.lit(_BLOCK)))
        )
        .repartition(key_col, "position")
    )
    block_end = F.least("_last", F.col("position") + (_BLOCK - 1))
    return blocks.withColumn(
        "position", F.explode(F.sequence("position", block_end))
    ).drop("_last")


def first_free_positions(
    starts: DataFrame, occupied: DataFrame, key_col: str, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` unoccupied positions for each key, from its start position onward.

    The cost is linear in the number of occupied positions, however many one key has. Positions are
    shuffled as bitmaps of 64-bit words and exploded into rows only at the end.

    Args:
        starts: One row per ``key_col`` with its start ``position``; other columns are preserved.
        occupied: Distinct pairs of ``key_col`` and ``position``.
        output_col: The column that numbers each key's positions from 1.
    """
    word_index = F.shiftright("position", 6)
    bitmap = F.expr("bit_or(shiftleft(1L, int(position & 63)))").alias("_bits")
    occupied_words = with_known_size(
        occupied.groupBy(key_col, word_index.alias("position")).agg(bitmap)
    )
    occupied_counts = occupied_words.groupBy(key_col).agg(
        F.sum(F.bit_count("_bits")).alias("_taken")
    )
    ranges = starts.join(occupied_counts, key_col, "left")
    ranges = ranges.withColumns({"_start": F.col("position"), "position": word_index})
    last_word_index = F.shiftright(
        F.col("_start") + F.coalesce("_taken", F.lit(0)) + n, 6
    )
    words = expand_positions(ranges, key_col, last_word_index - F.col("position") + 1)
    start_mask = "shiftleft(-1L, int(greatest(_start - 64 * position, 0)))"
    free_mask = F.expr(f"~coalesce(_bits, 0L) & {start_mask}")
    free_words = words.join(occupied_words, [key_col, "position"], "left").withColumn(
        "_free", free_mask
    )
    first_words = top_n_per_group(
        free_words.filter("_free != 0"), [key_col], ["position"], n
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = first_words.withColumn(
        "_so_far", F.sum(F.bit_count("_free")).over(running_window)
    )
    remaining_bits = F.expr("shiftrightunsigned(_free, _bit)")
    rank = (F.col("_so_far") - F.bit_count(remaining_bits) + 1).cast("int")
    return (
        counted.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter((remaining_bits.bitwiseAND(1) == 1) & (rank <= n))
        .withColumn("position", 64 * F.col("position") + F.col("_bit"))
        .select(key_col, *starts.drop(key_col).columns, rank.alias(output_col))
    )

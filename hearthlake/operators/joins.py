"""Skew-aware joins that use salting to spread hot keys across partitions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import (
    is_broadcastable,
    get_shuffle_partitions,
    unique_column_name,
)

# Hot keys are split into salt buckets this many times smaller than an average partition, because
# hash partitioning is uneven when there are only as many buckets as partitions.
PIECES_PER_PARTITION = 4

# Maximum number of keys that Spark's frequent-items sketch can track.
MAX_TRACKED_KEYS = 1_000_000

# In a many-to-many join, keys that produce more output rows than this are salted.
PAIRS_PER_TASK = 100_000

# Maps a salt count to the hashes of the hot keys that need that many salts.
type HotKeys = Mapping[int, Sequence[int]]

# Used when the join key is unique.
NO_HOT_KEYS: HotKeys = {}


class SkewProfile:
    """Lazily detect the hot keys of a DataFrame for one or more join keys.

    A key is hot if it fills over half a partition, so there are at most two per partition. All
    join keys are profiled in a single pass with bounded memory.

    Args:
        partitions: Target partition count. Defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        rows: DataFrame,
        *join_keys: str | Sequence[str],
        partitions: int | None = None,
    ):
        self._rows = rows
        self._join_keys = [_as_tuple(on) for on in join_keys]
        self._partitions = partitions

    def hot_keys(self, on: str | Sequence[str]) -> HotKeys:
        return self._found[_as_tuple(on)]

    @cached_property
    def _found(self) -> dict[tuple[str, ...], HotKeys]:
        partitions = self._partitions or get_shuffle_partitions(self._rows.sparkSession)
        max_tracked = min(64 * partitions, MAX_TRACKED_KEYS)
        hash_args = (", ".join(f"`{key}`" for key in keys) for keys in self._join_keys)
        sketches = (
            f"approx_top_k(xxhash64({args}), {max_tracked // 32}, {max_tracked})"
            for args in hash_args
        )
        total_rows, *top_key_counts = self._rows.selectExpr(
            "count(*)", *sketches
        ).first()
        salt_counts = (
            _compute_salt_counts(counts, total_rows, partitions)
            for counts in top_key_counts
        )
        return dict(zip(self._join_keys, salt_counts))


def join_to_one(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | SkewProfile | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key.

    If ``table`` is small, Spark broadcasts it. If ``rows`` is small, ``table`` is first filtered
    with a semi join to avoid shuffling it. When both are large, the hot keys are salted: adaptive
    query execution (AQE) alone cannot split them if ``table`` comes directly from an aggregation.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: A DataFrame with the same hot keys as ``rows`` that is cheaper to scan, or its
            ``SkewProfile``, which can be reused across joins.
        unique: Whether the join key is also unique in ``rows``, so skew detection can be skipped.
    """
    keys = list(_as_tuple(on))
    if is_broadcastable(table):
        return rows.join(table, keys, how)
    if is_broadcastable(rows):
        return rows.join(
            table.join(rows.select(*keys).distinct(), keys, "left_semi"), keys, how
        )
    skew = rows if skewed_like is None else skewed_like
    skew = skew if isinstance(skew, SkewProfile) else SkewProfile(skew, keys)
    return _salted_join(
        rows, table, keys, how, NO_HOT_KEYS if unique else skew.hot_keys(keys)
    )


def join_many_to_many(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a many-to-many ``inner`` or ``left`` join, salting keys by their output row count.

    AQE detects skew from input size, which can be tiny for a key that produces many output rows.
    """
    keys = list(on)
    partitions = get_shuffle_partitions(rows.sparkSession)
    tagged_keys = rows.select(*keys, F.lit(True).alias("own")).union(
        right_df.select(*keys, F.lit(False))
    )
    pair_count = F.count_if("own").cast("double") * F.count_if(~F.col("own"))
    output_sizes = (
        tagged_keys.dropna().groupBy(F.xxhash64(*keys)).agg(pair_count.alias("pairs"))
    )
    skewed_keys = output_sizes.filter(F.col("pairs") > PAIRS_PER_TASK).orderBy(
        F.desc("pairs")
    )
    key_counts = [
        (key_hash, int(count)) for key_hash, count in skewed_keys.head(2 * partitions)
    ]
    if not key_counts:
        return rows.join(right_df, keys, how)
    hot_keys = _compute_salt_counts(
        key_counts, sum(count for _, count in key_counts), partitions
    )
    return _salted_join(rows, right_df, keys, how, hot_keys, partitions)


def flag_present(
    rows: DataFrame, keys_df: DataFrame, flag_col: str, **options
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether each row has a match in ``keys_df``.

    The rows of ``keys_df`` must be distinct. ``options`` are passed to ``join_to_one``.
    """
    joined = join_to_one(
        rows, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, **options
    )
    return joined.select(*rows.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _as_tuple(on: str | Sequence[str]) -> tuple[str, ...]:
    return (on,) if isinstance(on, str) else tuple(on)


def _compute_salt_counts(
    key_counts: Sequence[tuple[int, int]], total_rows: int, partitions: int
) -> HotKeys:
    hot_keys = defaultdict(list)
    for key_hash, count in key_counts:
        if count > max(1, total_rows / (2 * partitions)):
            num_buckets = min(
                count, count * partitions * PIECES_PER_PARTITION // total_rows
            )
            hot_keys[1 << num_buckets.bit_length()].append(key_hash)
    return hot_keys


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys,
    partitions: int | None = None,
) -> DataFrame:
    """Join with salted hot keys. ``partitions`` fixes the task count regardless of input size."""
    if not hot_keys:
        return rows.join(table, keys, how)
    salt_cases = (
        F.when(F.xxhash64(*keys).isin(*hashes), count)
        for count, hashes in hot_keys.items()
    )
    num_salts = F.coalesce(*salt_cases, F.lit(1)).cast("bigint")
    salt_col = unique_column_name(rows, "_salt")
    # Hashing the partition id spreads duplicate rows too. Unlike a random salt, it is retry-safe.
    salted = rows.withColumn(
        salt_col,
        F.pmod(F.xxhash64(*_hashable_columns(rows), F.spark_partition_id()), num_salts),
    )
    if partitions:
        salted = salted.repartition(partitions, *keys, salt_col)
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _hashable_columns(rows: DataFrame) -> list[str]:
    names = (name for name, data_type in rows.dtypes if "map<" not in data_type)
    return [f"`{name.replace('`', '``')}`" for name in names]

"""Check and discover functional dependencies from the data rather than the schema.

A table is in Boyce-Codd normal form if every set of columns that determines another is a key.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import combinations, count, permutations
from math import ceil, comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.bit_sets import prefilter_by_hashes
from hearthlake.operators.frames import (
    distinct_keys,
    create_empty_df,
    estimate_input_bytes,
    get_shuffle_partitions,
    repartition_if_small,
    union_all,
)
from hearthlake.operators.joins import SkewProfile, join_to_one
from hearthlake.quality.groups import fingerprint, unpivot_column_sets, with_labels
from hearthlake.quality.profile import table_stats
from hearthlake.schema import BASE_TABLES
from hearthlake.session import prefer_hash_joins, temporary_settings
from hearthlake.sources.scratch import materialize

# Column sets, besides the primary keys, that the schema design makes assumptions about.
_EXTRA_DETERMINANTS = {
    "homes": [["address"], ["address", "neighborhood_id"]],
    "listings": [["property_id", "listing_date"]],
    "schools": [["neighborhood_id"]],
    "sale_transactions": [["property_id"], ["property_id", "sale_date"]],
    "favorites": [["property_id"], ["buyer_id", "property_id"]],
}

DETERMINANTS = {
    name: [table.columns[:1], *_EXTRA_DETERMINANTS.get(name, [])]
    for name, table in BASE_TABLES.items()
}

_METRIC_COLUMNS = ("group_cnt", "repeated_groups", "conflicting_groups")

# Hash aggregation uses about 100 bytes per distinct value or value pair. These targets bound
# memory use by sizing each task in stored input bytes or in value pairs.
PROFILED_BYTES_PER_TASK = 4 << 20
COUNTED_PAIRS_PER_TASK = 1_000_000


def check_dependencies(
    db: Database, determinants: Mapping[str, Sequence[Sequence[str]]] = DETERMINANTS
) -> DataFrame:
    """Check whether each column set determines the whole row and whether it is a key.

    Comparisons are null-safe. Exact duplicates stop a set being a key, but not determining the row.
    Rows in a group are compared by hash to avoid shuffling long strings. If a group's hashes all
    match, its full rows are compared too, and a collision triggers a retry with a new seed.
    """
    candidates = [
        (name, columns)
        for name, column_sets in determinants.items()
        for columns in column_sets
    ]
    for seed in count():
        hash_exprs = {
            name: fingerprint(db[name].columns, str(seed)) for name in determinants
        }
        hashed_tables = {
            name: db[name].withColumn("_version", F.expr(hash_exprs[name]))
            for name in hash_exprs
        }
        partial_metrics = materialize(_compute_group_metrics(hashed_tables, candidates))
        if not _has_collision(hashed_tables, candidates, partial_metrics.dropna()):
            break
    metrics = partial_metrics.groupBy("set_no").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    labels = [(name, ",".join(columns)) for name, columns in candidates]
    labeled = with_labels(metrics, labels, "table_name", "determinant").fillna(0)
    return labeled.select(
        "*",
        (F.col("conflicting_groups") == 0).alias("determines_row"),
        (F.col("repeated_groups") == 0).alias("is_key"),
    )


def _compute_group_metrics(
    hashed_tables: Mapping[str, DataFrame], candidates: Sequence[tuple]
) -> DataFrame:
    """Compute partial metrics per candidate, keying single-hash duplicate groups by their hash."""
    unpivoted = union_all(
        unpivot_column_sets(
            hashed_tables[name], _column_sets_for_table(candidates, name), "_version"
        )
        for name in hashed_tables
    )
    groups = unpivoted.groupBy(*unpivoted.drop("_version").columns).agg(
        (F.count("*") > 1).alias("repeats"),
        (F.min("_version") < F.max("_version")).alias("differs"),
        F.min("_version").alias("least"),
    )
    unverified_hash = F.when(
        F.col("repeats") & ~F.col("differs"), F.col("least")
    ).alias("_version")
    count_exprs = (F.count("*"), F.count_if("repeats"), F.count_if("differs"))
    return (
        groups.groupBy("set_no", unverified_hash)
        .agg(*count_exprs)
        .toDF("set_no", "_version", *_METRIC_COLUMNS)
    )


def _has_collision(
    hashed_tables: Mapping[str, DataFrame],
    candidates: Sequence[tuple],
    unverified: DataFrame,
) -> bool:
    """Return whether distinct rows in the same group share any of the ``unverified`` hashes."""

    def find_collisions(name: str) -> DataFrame:
        column_sets = _column_sets_for_table(candidates, name)
        hashes = unverified.filter(F.col("set_no").isin(*column_sets)).select(
            "_version"
        )
        unpivoted = unpivot_column_sets(
            prefilter_by_hashes(hashed_tables[name], hashes).distinct(),
            column_sets,
            "_version",
        )
        return (
            unpivoted.groupBy(*unpivoted.columns)
            .count()
            .filter("count > 1")
            .select("set_no")
        )

    table_names = {
        candidates[set_no][0]
        for (set_no,) in unverified.select("set_no").distinct().collect()
    }
    return (
        bool(table_names)
        and not union_all(map(find_collisions, sorted(table_names))).isEmpty()
    )


def check_dependency(
    df: DataFrame, determinant: Sequence[str], dependent: Sequence[str]
) -> DataFrame:
    """Return one row indicating whether ``determinant`` determines ``dependent`` in ``df``."""
    db = Database(df.sparkSession, {"given": df.select(*determinant, *dependent)})
    return check_dependencies(db, {"given": [determinant]}).drop("table_name")


def discover_dependencies(
    db: Database, tables: Sequence[str] = ("homes", "listings", "mortgages")
) -> DataFrame:
    """For each ordered column pair, count the rows to remove for the first to determine the second.

    An exact dependency on a non-unique determinant violates Boyce-Codd normal form.
    """
    group_cnt = F.col("distinct_cnt") + (F.col("null_cnt") > 0).cast("bigint")
    column_stats = table_stats(db, tables).select(
        "table_name",
        F.col("column_name").alias("determinant"),
        group_cnt.alias("group_cnt"),
        (F.col("row_cnt") - group_cnt).alias("repeats"),
    )
    input_bytes = sum(estimate_input_bytes(db[name]) for name in tables)
    with _min_shuffle_partitions(db.spark, ceil(input_bytes / PROFILED_BYTES_PER_TASK)):
        column_stats = materialize(column_stats)
    non_unique_stats = column_stats.filter("repeats > 0").collect()
    non_unique_cols = {(row.table_name, row.determinant) for row in non_unique_stats}
    row_counts = {
        row.table_name: row.group_cnt + row.repeats for row in non_unique_stats
    }
    column_counts = Counter(name for name, _ in non_unique_cols)
    tasks_by_table = {
        name: ceil(row_counts[name] * comb(num_columns, 2) / COUNTED_PAIRS_PER_TASK)
        for name, num_columns in column_counts.items()
    }
    with _min_shuffle_partitions(db.spark, sum(tasks_by_table.values())):
        consistent_counts = materialize(
            _count_consistent_duplicates(db, tables, non_unique_cols, tasks_by_table)
        )
    rows_to_remove = F.col("repeats") - F.col("agreeing_repeats")
    return consistent_counts.join(column_stats, ["table_name", "determinant"]).select(
        "table_name",
        "determinant",
        "dependent",
        "group_cnt",
        rows_to_remove.alias("rows_to_remove"),
        ((rows_to_remove == 0) & (F.col("repeats") > 0)).alias("breaks_normal_form"),
    )


@contextmanager
def _min_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Use at least ``partitions`` shuffle partitions, coalesced only while small enough to hash."""
    with prefer_hash_joins(spark):
        partitions = max(partitions, get_shuffle_partitions(spark))
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(partitions)}
        ):
            yield


def _count_consistent_duplicates(
    db: Database,
    tables: Sequence[str],
    non_unique_cols: Collection[tuple[str, str]],
    tasks_by_table: Mapping[str, int],
) -> DataFrame:
    """Per ordered pair, count rows beyond the first with their group's most frequent dependent.

    Value pairs that occur only once contribute nothing, so only pairs of ``non_unique_cols`` are
    counted, and singletons are dropped after their counts have been shuffled.

    Args:
        tasks_by_table: Number of tasks used to count each table's value pairs.
    """
    column_pairs = [
        (name, pair) for name in tables for pair in combinations(db[name].columns, 2)
    ]
    pair_dfs = [create_empty_df(db.spark, "set_no int, bigint_0 bigint")]
    for name in tables:
        columns = [
            column for column in db[name].columns if (name, column) in non_unique_cols
        ]
        column_sets = {
            set_no: pair
            for set_no, pair in _column_sets_for_table(column_pairs, name).items()
            if {*pair} <= {*columns}
        }
        if column_sets:
            pair_dfs.append(
                _explode_value_pairs(
                    db[name].select(*columns), column_sets, tasks_by_table[name]
                )
            )
    value_pairs = union_all(pair_dfs)
    pair_counts = (
        value_pairs.groupBy(*value_pairs.columns).count().filter(F.col("count") > 1)
    )

    # Reuse each count for both directions of pair n, numbered 2n and 2n + 1.
    types = sorted(
        {slot.rpartition("_")[0] for slot in value_pairs.drop("set_no").columns}
    )
    directions = (
        F.struct(
            (F.col("set_no") * 2 + side).alias("set_no"),
            *(
                _slot_or_null(pair_counts, f"{name}_{side}").alias(name)
                for name in types
            ),
        )
        for side in (0, 1)
    )
    consistent_counts = (
        pair_counts.select(F.inline(F.array(*directions)), "count")
        .groupBy("set_no", *types)
        .agg(F.max("count").alias("commonest"))
        .groupBy("set_no")
        .agg(F.sum(F.col("commonest") - 1).alias("agreeing_repeats"))
    )
    labels = [
        (name, *ordered_pair)
        for name, pair in column_pairs
        for ordered_pair in permutations(pair)
    ]
    return with_labels(
        consistent_counts, labels, "table_name", "determinant", "dependent"
    ).fillna(0)


def _explode_value_pairs(
    rows: DataFrame, column_sets: Mapping[int, Sequence[str]], num_tasks: int
) -> DataFrame:
    """Explode each row into one row per column pair, dropping pairs that hold a unique string."""
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    encoded = repartition_if_small(
        _dictionary_encode_strings(_widen_to_bigint(rows), string_cols)
    )
    if num_tasks > 1:
        # Salt with the partition id to spread identical rows across partitions.
        encoded = encoded.repartition(
            num_tasks, *encoded.columns, F.spark_partition_id()
        )
    unpivoted = unpivot_column_sets(encoded, column_sets)
    for side in (0, 1):
        if string_set_nos := [
            set_no for set_no, pair in column_sets.items() if pair[side] in string_cols
        ]:
            is_unique_string = (
                F.col("set_no").isin(string_set_nos) & F.col(f"bigint_{side}").isNull()
            )
            unpivoted = unpivoted.filter(~is_unique_string)
    return unpivoted


def _widen_to_bigint(rows: DataFrame) -> DataFrame:
    """Cast ints and dates to bigint, since each extra type adds two columns to every pair."""
    converters = {"int": F.col, "date": F.unix_date}
    return rows.withColumns(
        {
            name: converters[data_type](name).cast("bigint")
            for name, data_type in rows.dtypes
            if data_type in converters
        }
    )


def _dictionary_encode_strings(
    rows: DataFrame, string_cols: Sequence[str]
) -> DataFrame:
    """Replace each string with a numeric id to avoid shuffling it once per column pair.

    Nulls are encoded as -1, and strings that occur only once are encoded as null.
    """
    encoded = rows
    skew_profile = SkewProfile(rows, *string_cols)
    for name in string_cols:
        duplicates = (
            rows.groupBy(name).agg(F.count("*").alias("_rows")).filter("_rows > 1")
        )
        dictionary = distinct_keys(duplicates, name).withColumn(
            "_id", F.monotonically_increasing_id()
        )
        encoded = join_to_one(
            encoded, materialize(dictionary), name, skewed_like=skew_profile
        )
        encoded = encoded.withColumn(
            name, F.when(F.isnull(name), -1).otherwise(F.col("_id"))
        )
        encoded = encoded.drop("_id")
    return encoded


def _column_sets_for_table(
    column_sets: Sequence[tuple[str, Sequence[str]]], table: str
) -> dict:
    return {
        set_no: columns
        for set_no, (name, columns) in enumerate(column_sets)
        if name == table
    }


def _slot_or_null(df: DataFrame, slot: str) -> Column:
    return F.col(slot) if slot in df.columns else F.lit(None)

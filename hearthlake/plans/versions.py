"""Verify a run's changes using only the stored table versions from before and after it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlake.errors import VerificationError
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import union_all
from hearthlake.quality.differences import diff_table
from hearthlake.session import prefer_hash_joins
from hearthlake.sources.filesystem import require_disjoint_paths
from hearthlake.sources.manifest import StoredTable
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.sources.sinks import write_report
from hearthlake.sources.warehouse import read_manifest

# Tables whose first column uniquely identifies a row even before validation.
KEYED_TABLES = (
    "agents",
    "neighborhoods",
    "buyers",
    "homes",
    "listings",
    "sale_transactions",
    "mortgages",
)


def diff_versions(
    spark: SparkSession,
    data_dir: str,
    new_dir: str,
    out_dir: str | None = None,
    old_step: str | None = None,
    new_step: str | None = None,
    tables: Sequence[str] = KEYED_TABLES,
) -> DataFrame:
    """List the rows that were inserted, updated or deleted between two stored versions.

    A version is either a directory of tables or a warehouse (optionally as of a given step).
    Changed rows are written to ``<out_dir>/<table>`` with their old and new values, and reconciled
    against the table row counts. Rows in files shared by both versions need no comparison.
    """
    root = resolve_output_folder(spark, out_dir, "diff")
    require_disjoint_paths(spark, root, data_dir, new_dir)
    old = read_manifest(spark, data_dir, old_step).tables
    new = read_manifest(spark, new_dir, new_step).tables
    actions = {
        name: partial(_write_table_diff, spark, old[name], new[name], root, name)
        for name in tables
    }
    with prefer_hash_joins(spark):
        return union_all(run_concurrently(spark, actions).values())


def _write_table_diff(
    spark: SparkSession, old: StoredTable, new: StoredTable, root: str, name: str
) -> DataFrame:
    """Write one table's diff and reconcile it with the row counts observed during the write."""
    (old_df, get_old_count), (new_df, get_new_count) = map(
        _observe_weighted_count, _read_rows_to_compare(spark, old, new)
    )
    diff_df, get_count_delta = _observe_weighted_count(
        diff_table(old_df, new_df), _row_count_delta()
    )
    written = write_report(diff_df, f"{root}/{name}")
    # A retried stage double-counts its rows, so a mismatch must be confirmed by a recount.
    if get_old_count() + get_count_delta() != get_new_count() and (
        discrepancy := _compute_row_count_discrepancy(spark, old, new, written)
    ):
        raise VerificationError(
            f"The differences in {name} leave {discrepancy} rows unexplained"
        )
    return written.select(
        F.lit(name).alias("table_name"), "row_id", "change_type", "changed_columns"
    )


def _observe_weighted_count(
    rows: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a getter for its total weight, valid after an action."""
    if not rows.inputFiles():
        # Without an observation, Spark knows the input is empty and can eliminate the join.
        return rows, lambda: 0
    observation = Observation()

    def get_total() -> int:
        # Spark prunes empty inputs from the plan, and ``get`` then fails on the empty metrics row.
        was_pruned = observation._jo.getRow().size() == 0
        return 0 if was_pruned else observation.get["total"] or 0

    return rows.observe(observation, F.sum(F.lit(weight)).alias("total")), get_total


def _row_count_delta() -> Column:
    """Return a changed row's effect on the row count: 1 if inserted, -1 if deleted, else null."""
    change_type = F.col("change_type")
    return (
        F.when(change_type == "inserted", 1)
        .when(change_type == "deleted", -1)
        .alias("sign")
    )


def _compute_row_count_discrepancy(
    spark: SparkSession, old: StoredTable, new: StoredTable, written: DataFrame
) -> int:
    """Recount rows from the stored files and return old + inserted - deleted - new."""
    deltas = [
        old.read(spark).select(F.lit(1).alias("sign")),
        written.select(_row_count_delta()),
        new.read(spark).select(F.lit(-1).alias("sign")),
    ]
    return union_all(deltas).agg(F.sum("sign")).first()[0] or 0


def _read_rows_to_compare(
    spark: SparkSession, old: StoredTable, new: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Read both versions, skipping shared files if each row in them would only match itself."""
    can_compare_files = (old.ddl, old.layout) == (new.ddl, new.layout) and not (
        old.patches or new.patches
    )
    if can_compare_files and (shared_files := old.files(spark) & new.files(spark)):
        shared_df, old_only_df = (
            table.read(spark) for table in old.split(spark, shared_files)
        )
        new_only_df = new.split(spark, shared_files)[1].read(spark)
        if _has_unique_ids(shared_df, old_only_df.union(new_only_df)):
            return old_only_df, new_only_df
    return old.read(spark), new.read(spark)


def _has_unique_ids(rows: DataFrame, other_rows: DataFrame) -> bool:
    """Return whether every id in ``rows`` is non-null, unique and absent from ``other_rows``."""
    row_id = F.col(rows.columns[0]).alias("row_id")
    ids = rows.select(row_id, F.lit(True).alias("own")).union(
        other_rows.select(row_id, F.lit(False))
    )
    # Duplicate ids are rare, so partial aggregation before the shuffle would save nothing.
    grouped = ids.repartition("row_id").groupBy("row_id")
    has_conflict = F.expr("any(own) AND (count(*) > 1 OR row_id IS NULL) AS clashes")
    return grouped.agg(has_conflict).filter("clashes").isEmpty()

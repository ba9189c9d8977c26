"""Output sinks: report folders, sorted extracts and temporary views.

A report folder contains exactly one report, so any tool can read it. Each new version is staged
separately and renamed into place, so an interrupted overwrite never leaves a partial report. The
previous version is archived rather than deleted::

    <parent>/<name>/part-*.csv
    <parent>/<name>/_COMPLETE
    <parent>/_<name>.history/00000002-superseded/
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import get_schema_ddl
from hearthlake.sources import filesystem
from hearthlake.sources.csv_files import read_csv, write_csv
from hearthlake.sources.scratch import materialize

REPORT_FORMATS = ("parquet", "csv")

_COMPLETION_MARKER = "_COMPLETE"


def write_files(
    df: DataFrame, path: str, file_format: str, append: bool = False
) -> None:
    """Write ``df`` to a new folder, or append it to an existing one."""
    if file_format not in REPORT_FORMATS:
        raise ValueError(
            f"file_format must be one of {REPORT_FORMATS}, not {file_format!r}"
        )
    mode = "append" if append else "errorifexists"
    if file_format == "csv":
        write_csv(df, path, mode)
    else:
        df.write.mode(mode).parquet(path)


def write_report(
    df: DataFrame, folder: str, file_format: str = "parquet", append: bool = False
) -> DataFrame:
    """Overwrite or append to the report in ``folder``, then read it back.

    Raises:
        ValueError: The folder contains unrelated files, or an append changes the format or schema.
    """
    spark = df.sparkSession
    metadata = f"{file_format}\n{get_schema_ddl(df)}"
    names = filesystem.list_names(spark, folder)
    allowed_prefixes = ("part-", "_", ".") if _COMPLETION_MARKER in names else ()
    if unexpected_files := [
        name for name in names if not name.startswith(allowed_prefixes)
    ]:
        raise ValueError(
            f"{folder} holds files that are no part of a report, such as {unexpected_files[0]}"
        )
    if append and (path := find_report_path(spark, folder)):
        if filesystem.read_text(spark, f"{path}/{_COMPLETION_MARKER}") != metadata:
            raise ValueError(
                f"The report in {folder} has another format or other columns"
            )
        write_files(df, path, file_format, append=True)
    else:
        _replace(df, folder, file_format, metadata)
    return read_report(spark, folder)


def _replace(df: DataFrame, folder: str, file_format: str, metadata: str) -> None:
    spark = df.sparkSession
    history_folder = _get_history_folder(spark, folder)
    version = (
        max(
            (int(name[:8]) for name in filesystem.list_names(spark, history_folder)),
            default=0,
        )
        + 1
    )
    staging_folder = filesystem.OwnedFolder(
        spark, history_folder, f"{version:08d}-upcoming"
    )
    try:
        write_files(df, staging_folder.path, file_format)
        filesystem.publish_text(
            spark, f"{staging_folder.path}/{_COMPLETION_MARKER}", metadata
        )
    except Exception:
        staging_folder.remove()
        raise
    if filesystem.exists(spark, folder):
        filesystem.rename(spark, folder, f"{history_folder}/{version:08d}-superseded")
    filesystem.rename(spark, staging_folder.path, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report in ``folder`` using the schema it was written with."""
    path = find_report_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"{folder} holds no complete report")
    file_format, ddl = filesystem.read_text(
        spark, f"{path}/{_COMPLETION_MARKER}"
    ).split("\n")
    if file_format == "csv":
        return read_csv(spark, path, ddl)
    return spark.read.schema(ddl).parquet(path)


def find_report_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the complete report, or None if there is none.

    Falls back to the staging folder if an overwrite was interrupted before the final rename.
    """
    if not filesystem.exists(spark, folder):
        history_folder = _get_history_folder(spark, folder)
        latest = filesystem.list_names(spark, history_folder)[-1:]
        folder = (
            f"{history_folder}/{latest[0]}"
            if latest and "-upcoming" in latest[0]
            else folder
        )
    return (
        folder if filesystem.exists(spark, f"{folder}/{_COMPLETION_MARKER}") else None
    )


def _get_history_folder(spark: SparkSession, folder: str) -> str:
    parent, _, name = filesystem.qualify_path(spark, folder).rpartition("/")
    return f"{parent}/_{name}.history"


def write_clustered(
    df: DataFrame, folder: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Overwrite the report in ``folder`` with range-partitioned, sorted files and read it back.

    Key ranges overlap only at file boundaries, so a filter on the sort key skips most files.
    The key is salted with a row hash so that a hot key can span several files.
    """
    salt = F.xxhash64(*df.columns, F.spark_partition_id())
    partitioned_df = df.withColumn("_spread", salt).repartitionByRange(
        *order_by, "_spread"
    )
    return write_report(
        partitioned_df.drop("_spread").sortWithinPartitions(*order_by), folder
    )


def stage_result(df: DataFrame, view_name: str) -> DataFrame:
    """Materialize ``df`` as a temporary view that is unaffected by later changes to its inputs."""
    staged_df = materialize(df)
    staged_df.createOrReplaceTempView(view_name)
    return staged_df


def export_tables(db: Database, folder: str, table_names: Iterable[str]) -> None:
    """Export each table to a new, self-contained ``<table>.parquet`` folder."""
    writes = {
        name: partial(db[name].write.parquet, f"{folder}/{name}.parquet")
        for name in table_names
    }
    run_concurrently(db.spark, writes)

"""Materialize intermediate results on shared storage so they survive executor loss.

A job deletes its scratch data once its result no longer depends on it. Anything left is deleted
when the application exits.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hearthlake.operators.frames import get_input_folder_names, is_broadcastable
from hearthlake.sources.filesystem import OwnedFolder

_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one, and then gets a folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="hearthlake-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new folder path on shared storage."""
    return output_folder or OwnedFolder(spark, get_shared_folder(spark), label).path


def write_unmarked(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet without a ``_SUCCESS`` marker, for paths published only after the write."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.partitionBy(*partition_by).parquet(path)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. Parquet also enables downstream column pruning and
    gives Spark an accurate size for choosing between broadcast and shuffle joins.

    Args:
        reader: The session used to read the data back. Defaults to ``df.sparkSession``.
    """
    spark = reader or df.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "scratch")
    _register_in_scope(folder)
    write_unmarked(df, folder.path)
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def _register_in_scope(folder: OwnedFolder) -> None:
    if (folders := _scratch_scope.get()) is not None:
        folders.append(folder)


def with_known_size(df: DataFrame) -> DataFrame:
    """Materialize a result that may be much smaller than its inputs so Spark can broadcast it.

    Adaptive query execution also detects this, but only after shuffling the other side of a join.
    """
    return df if is_broadcastable(df) else materialize(df)


@contextmanager
def scratch_scope() -> Iterator[list[OwnedFolder]]:
    """Delete data materialized in the block on exit. Its DataFrames must not be used afterwards."""
    folders: list[OwnedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield folders
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


def frees_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to delete its scratch data on return, except what its result depends on."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result_df = job(*args, **kwargs)
            input_names = get_input_folder_names(result_df) if folders else None
            in_use = [
                folder
                for folder in folders
                if input_names is None or folder.name in input_names
            ]
            folders[:] = [folder for folder in folders if folder not in in_use]
        for folder in in_use:
            _register_in_scope(folder)
        return result_df

    return wrapper

"""Read Parquet files as streaming sources."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hearthlake.database import Database
from hearthlake.operators.frames import estimate_input_bytes, get_shuffle_partitions
from hearthlake.schema import TABLES
from hearthlake.sources import filesystem
from hearthlake.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 64 << 30

_INPUT_BYTES_PER_STATE_STORE = 2 << 20
_MIN_STATE_STORES = 4


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files arriving in ``feed_dir`` using the schema of ``table``.

    Micro-batches are capped by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``, and
    always include at least one file.
    """
    reader = spark.readStream.schema(TABLES[table].ddl)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(feed_dir)


def replay_table(
    warehouse: Warehouse, table: str, num_batches: int, max_batch_bytes: int
) -> DataFrame:
    """Replay a source table as a stream of about ``num_batches`` batches, or more if it is large.

    A directory is streamed in place, and later runs pick up newly added files. A single file, or a
    table spanning several directories, is first copied to a staging directory in the warehouse and
    split into files; restarts resume from that copy.

    Raises:
        ValueError: The table has changed since the first run, other than by adding files.
    """
    spark = warehouse.spark
    source_table = warehouse.source_table(table)
    source_df = source_table.read(spark)
    size_bytes = max(estimate_input_bytes(source_df), 1)
    num_batches = max(num_batches, math.ceil(size_bytes / max_batch_bytes))
    paths = [*(part.path for part in source_table.parts), *source_table.patches]
    has_flat_layout = not (
        source_table.partitioning or any(part.files for part in source_table.parts)
    )
    in_place = (
        has_flat_layout and len(paths) == 1 and filesystem.is_folder(spark, paths[0])
    )
    source_id = " ".join(paths if in_place else [*paths, f"({size_bytes} bytes)"])

    pointer_path = f"{warehouse.root}/_feeds/{table}.txt"
    if not filesystem.exists(spark, pointer_path):
        feed_dir = (
            paths[0]
            if in_place
            else _split_into_batches(source_df, warehouse.root, table, num_batches)
        )
        filesystem.publish_text(spark, pointer_path, f"{feed_dir}\n{source_id}")
    feed_dir, _, initial_source_id = filesystem.read_text(
        spark, pointer_path
    ).partition("\n")
    if source_id != initial_source_id:
        raise ValueError(
            f"The stream began on {initial_source_id} and cannot go on with {source_id}"
        )
    if in_place:
        return read_feed(
            spark, feed_dir, table, bytes_per_batch=math.ceil(size_bytes / num_batches)
        )
    num_files = sum(
        name.endswith(".parquet") for name in filesystem.list_names(spark, feed_dir)
    )
    return read_feed(spark, feed_dir, table, math.ceil(num_files / num_batches))


def _split_into_batches(
    rows: DataFrame, root: str, table: str, num_batches: int
) -> str:
    staging_dir = filesystem.OwnedFolder(rows.sparkSession, f"{root}/feeds", table).path
    rows.write.option(
        "maxRecordsPerFile", math.ceil(rows.count() / num_batches)
    ).parquet(staging_dir)
    return staging_dir


def estimate_state_partitions(db: Database, tables: Iterable[str]) -> int:
    """Estimate the state partitions needed to replay ``tables``, up to the shuffle partition count.

    Spark never coalesces a stream's partitions, and even an empty state store writes in every batch.
    """
    num_partitions = (
        sum(estimate_input_bytes(db[table]) for table in tables)
        // _INPUT_BYTES_PER_STATE_STORE
    )
    return min(max(num_partitions, _MIN_STATE_STORES), get_shuffle_partitions(db.spark))

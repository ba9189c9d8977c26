"""Publish micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlake.database import Change, Database
from hearthlake.session import temporary_settings
from hearthlake.sources.scratch import materialize, scratch_scope
from hearthlake.sources.warehouse import Warehouse

# Streaming upserts are stored as patches; a table is compacted once it has this many.
MAX_PATCHES = 32

# State never expires, so keep it on disk in RocksDB. Session settings override these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_warehouse(
    spark: SparkSession, root: str, source: str | None = None
) -> Warehouse:
    """Create a warehouse for a single stream, where each batch writes only its changed rows."""
    return Warehouse(spark, root, source, max_patches=MAX_PATCHES)


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    build_change: Callable[[Database, DataFrame], Change],
    output_mode: str = "append",
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Start a query that publishes ``build_change(db, batch_df)`` for every micro-batch.

    The checkpoint is stored in the warehouse. Writes are idempotent: if Spark replays a batch
    after a restart, its already committed step is skipped.

    Args:
        trigger: Arguments for ``DataStreamWriter.trigger``. By default the query processes all
            available data and then stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materialize replayed batches too, or Spark would not commit their state.
            materialized_df = materialize(batch_df, reader=warehouse.spark)
            warehouse.run(
                f"batch-{batch_id}", lambda db: build_change(db, materialized_df)
            )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(publish_batch)
    )
    # A query copies the session's settings when it starts.
    spark = stream_df.sparkSession
    state_store_conf = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_SETTINGS.items()
    }
    with temporary_settings(spark, state_store_conf):
        return writer.start()

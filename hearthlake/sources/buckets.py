"""Copies of tables bucketed by one key, for shuffle-free aggregations and joins.

Each bucket is read by a single task, so rows with hot keys are stored separately in unbucketed
files that can be read in parallel. Tables bucketed together share the same set of hot keys, so any
per-key operation can run independently on the bucketed and hot rows, as ``Database.per_key`` does.

The buckets are external tables in the session's catalog. A small manifest is published last, so an
interrupted write leaves the previous version active. Other sessions use it to register the tables::

    <folder>/<key>/_versions/00000001.json
    <folder>/<key>/version-<attempt>/<table>/{buckets,hot}/part-*.parquet
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Database
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import get_schema_ddl, get_shuffle_partitions
from hearthlake.operators.joins import SkewProfile
from hearthlake.sources import filesystem
from hearthlake.sources.scratch import write_unmarked


@dataclass(frozen=True)
class BucketedTables:
    """One version of the tables bucketed by ``key``. ``ddls`` maps each table to its schema."""

    path: str
    key: str
    buckets: int
    has_hot_keys: bool
    ddls: Mapping[str, str]

    def catalog_name(self, table: str) -> str:
        return f"{table}_by_{self.key}_{self.path[-12:]}"

    def halves(self, spark: SparkSession) -> list[Database]:
        """Return a database of the bucketed rows, plus one of the hot-key rows if there are any."""
        readers = [self._read_buckets, self._read_hot][: 1 + self.has_hot_keys]
        return [
            Database(
                spark, {table: partial(reader, spark, table) for table in self.ddls}
            )
            for reader in readers
        ]

    def _read_buckets(self, spark: SparkSession, table: str, *_) -> DataFrame:
        location = f"{self.path}/{table}/buckets".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(table)} ({self.ddls[table]}) "
            f"USING parquet CLUSTERED BY ({self.key}) SORTED BY ({self.key}) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(self.catalog_name(table))

    def _read_hot(self, spark: SparkSession, table: str, *_) -> DataFrame:
        return spark.read.schema(self.ddls[table]).parquet(f"{self.path}/{table}/hot")


def write_bucketed(
    tables: Mapping[str, DataFrame], key: str, folder: str, buckets: int | None = None
) -> BucketedTables:
    """Write a new version of the tables, bucketed and sorted by ``key``, with column statistics.

    Args:
        tables: DataFrames by table name. ``key`` must have the same type in all of them.
        buckets: Number of buckets. Defaults to the session's shuffle partition count. A key is hot
            if it would fill more than half a bucket in any table.
    """
    spark = next(iter(tables.values())).sparkSession
    buckets = buckets or get_shuffle_partitions(spark)
    hot_key_jobs = {
        name: partial(SkewProfile(df, key, partitions=buckets).hot_keys, key)
        for name, df in tables.items()
    }
    hot_key_results = run_concurrently(spark, hot_key_jobs).values()
    hot_hashes = {
        key_hash
        for hot_keys in hot_key_results
        for size_group in hot_keys.values()
        for key_hash in size_group
    }

    root = f"{filesystem.qualify_path(spark, folder)}/{key}"
    path = filesystem.OwnedFolder(spark, root, "version").path
    ddls = {name: get_schema_ddl(df) for name, df in tables.items()}
    version = BucketedTables(path, key, buckets, bool(hot_hashes), ddls)
    is_hot = F.xxhash64(key).isin(*hot_hashes)
    write_jobs = {
        name: partial(_write, df, name, version, is_hot) for name, df in tables.items()
    }
    run_concurrently(spark, write_jobs)
    manifest_path = (
        f"{root}/_versions/{len(_list_version_files(spark, root)) + 1:08d}.json"
    )
    filesystem.publish_text(spark, manifest_path, json.dumps(asdict(version)))
    return version


def with_buckets(db: Database, folder: str) -> Database:
    """Return a copy of ``db`` whose reports read from the latest bucketed tables in ``folder``.

    The bucketed tables are snapshots and do not reflect later changes to the source tables.
    """
    colocated = {}
    for key in filesystem.list_names(db.spark, folder):
        for manifest_path in _list_version_files(db.spark, f"{folder}/{key}")[-1:]:
            version = BucketedTables(
                **json.loads(filesystem.read_text(db.spark, manifest_path))
            )
            colocated[key] = version.halves(db.spark)
    if not colocated:
        raise FileNotFoundError(f"{folder} holds no bucketed tables")
    return replace(db, colocated=colocated)


def _write(
    rows: DataFrame, table: str, version: BucketedTables, is_hot: Column
) -> None:
    key = version.key
    buckets = version.buckets
    catalog_name = version.catalog_name(table)
    if version.has_hot_keys:
        write_unmarked(rows.filter(is_hot), f"{version.path}/{table}/hot")
    # Repartitioning uses the same hash as bucketing, so each task writes one bucket as one file.
    writer = (
        rows.filter(~is_hot)
        .repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(catalog_name, "parquet", path=f"{version.path}/{table}/buckets")
    rows.sparkSession.sql(
        f"ANALYZE TABLE {catalog_name} COMPUTE STATISTICS FOR ALL COLUMNS"
    )


def _list_version_files(spark: SparkSession, root: str) -> list[str]:
    names = filesystem.list_names(spark, f"{root}/_versions")
    return [f"{root}/_versions/{name}" for name in names if name.endswith(".json")]

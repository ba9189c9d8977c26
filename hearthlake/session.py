"""Spark session configuration tuned for the jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-step jobs and streams run the same stages many times; compile each only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Plans are rendered for listeners after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum shuffle partition size for building a hash table, which cannot spill to disk.
MAX_HASHED_BYTES = 16 << 20

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("hearthlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. A lock serializes use across threads."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins when all partitions of one side are small enough.

    Partitions are not coalesced beyond ``MAX_HASHED_BYTES``. Other joins sort and spill as usual.
    """
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(advisory_size_key)
    )
    overrides = {
        advisory_size_key: str(min(advisory_bytes, MAX_HASHED_BYTES)),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(
            MAX_HASHED_BYTES
        ),
    }
    return temporary_settings(spark, overrides)

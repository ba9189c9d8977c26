"""Data quality jobs for the tables in a data directory. See ``hearthlake.quality`` for options."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.quality import addresses, constraints, dependencies, profile
from hearthlake.sources.warehouse import open_database


def check_primary_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find null and duplicate primary keys."""
    return constraints.check_primary_keys(open_database(spark, data_dir), **options)


def check_unique(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find unique constraint violations in emails and sellers' homes."""
    return constraints.check_unique(open_database(spark, data_dir), **options)


def check_domains(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find ratings and listing statuses outside their allowed values."""
    return constraints.check_domains(open_database(spark, data_dir), **options)


def check_foreign_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find foreign key values that have no parent row."""
    return constraints.check_foreign_keys(open_database(spark, data_dir), **options)


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available ID for each identity column."""
    return constraints.next_ids(open_database(spark, data_dir))


def check_dependencies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the declared keys and functional dependencies against the data."""
    return dependencies.check_dependencies(open_database(spark, data_dir), **options)


def discover_dependencies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find undeclared functional dependencies that would violate the normal form."""
    return dependencies.discover_dependencies(open_database(spark, data_dir), **options)


def table_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute exact statistics for every column of the main tables."""
    return profile.table_stats(open_database(spark, data_dir), **options)


def approx_distinct_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile every column cheaply, using approximate distinct counts."""
    return profile.approx_distinct_stats(open_database(spark, data_dir), **options)


def approx_common_values(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each table's most frequent IDs, which can cause join skew."""
    return profile.approx_common_values(open_database(spark, data_dir), **options)


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes whose address matches zero or multiple neighborhoods."""
    return addresses.ambiguous_addresses(open_database(spark, data_dir))

"""Jobs that fit models on the tables in a data directory. See ``hearthlake.models`` for options."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models import conversion, prices, recommendations, segments
from hearthlake.sources.warehouse import open_database


def price_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each home's fair price from size and neighborhood, and flag underpriced homes."""
    return prices.price_model(open_database(spark, data_dir), **options)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index from homes that were sold more than once."""
    return prices.repeat_sales_index(open_database(spark, data_dir))


def inspection_conversion_model(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Predict each inspection's purchase probability from its feedback."""
    return conversion.inspection_conversion_model(
        open_database(spark, data_dir), **options
    )


def recommend_homes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recommend the homes that each buyer is most likely to favorite next."""
    return recommendations.recommend_homes(open_database(spark, data_dir), **options)


def neighborhood_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group neighborhoods into market segments by schools, air quality and crime."""
    return segments.neighborhood_segments(open_database(spark, data_dir), **options)

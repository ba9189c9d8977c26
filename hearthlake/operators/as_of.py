"""As-of event lookups that avoid a range join between days and events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.frames import union_all


def find_events_as_of(
    lookups: DataFrame,
    events: DataFrame,
    key: str,
    event: Column,
    *,
    forward: bool = False
) -> DataFrame:
    """Return the latest ``event`` as of each distinct ``key`` and ``day`` in ``lookups``.

    With ``forward``, return the earliest event on or after that day. Same-day ties resolve to the
    minimum event. Rows are pre-aggregated, so a key's window partition has at most one row per day.
    """
    lookup_days = lookups.select(key, "day", F.lit(True).alias("is_wanted"))
    event_days = events.dropna(subset=[key, "day"]).select(
        key, "day", event.alias("event")
    )
    days = union_all([lookup_days, event_days]).groupBy(key, "day")
    days = days.agg(
        F.max("is_wanted").alias("is_wanted"), F.min("event").alias("event")
    )
    order = F.desc_nulls_first("day") if forward else F.asc_nulls_first("day")
    nearest = F.last("event", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(order)
    )
    return days.withColumn("event", nearest).filter("is_wanted").drop("is_wanted")

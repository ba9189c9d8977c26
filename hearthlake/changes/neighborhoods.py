"""Insert neighborhoods and assign homes to them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlake.changes.rows import add_column
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database
from hearthlake.functions.logic import is_disallowed
from hearthlake.operators.joins import flag_present
from hearthlake.quality.addresses import detect_neighborhoods
from hearthlake.request_log import (
    ADD_NEIGHBORHOOD,
    INSERTED,
    get_rejected_requests,
    is_successful,
)
from hearthlake.schema import RATINGS, TABLES
from hearthlake.sources.scratch import materialize


def backfill_neighborhoods(db: Database) -> Change:
    """Backfill each home's ``neighborhood_id`` from its address, adding the column if needed.

    A home keeps its current value if its address matches no neighborhood. The outcomes list the
    updated homes.
    """
    if "neighborhood_id" not in db["homes"].columns:
        db = db.apply(add_column(db, "homes", "neighborhood_id", "bigint"))
    homes = db["homes"]
    existing_assignments = homes.selectExpr(
        "property_id", "neighborhood_id AS old_neighborhood_id"
    )
    detected = existing_assignments.join(
        detect_neighborhoods(db, homes, "property_id"), "property_id"
    )
    old_id = F.col("old_neighborhood_id")
    changed_homes = materialize(
        detected.filter(~F.coalesce("detected_id", old_id).eqNullSafe(old_id))
    )
    new_assignments = changed_homes.select("property_id", "detected_id").distinct()
    backfilled_homes = homes.join(new_assignments, "property_id", "left").withColumn(
        "neighborhood_id", F.coalesce("detected_id", "neighborhood_id")
    )
    return Change(
        replaced={"homes": backfilled_homes.select(*homes.columns)},
        outcomes=changed_homes.withColumnRenamed("detected_id", "neighborhood_id"),
        affected=changed_homes,
        screened=True,
    )


@request_handler(ADD_NEIGHBORHOOD)
def add_neighborhoods(db: Database) -> Change:
    """Insert neighborhoods with their requested ids. A rejected request does not reserve its id."""
    requests = db.requests(ADD_NEIGHBORHOOD)
    first_valid_requests = (
        requests.filter(neighborhood_validation_error().isNull())
        .groupBy("neighborhood_id")
        .agg(F.min("request_seq").alias("request_seq"))
        .join(db.ids("neighborhoods"), "neighborhood_id", "left_anti")
    )
    flagged = flag_present(
        requests, first_valid_requests.select("request_seq"), "is_first", unique=True
    )
    decisions = materialize(
        flagged.withColumn("outcome", insert_outcome(~F.col("is_first")))
    )
    columns = TABLES["neighborhoods"].columns
    return Change(
        inserted={"neighborhoods": decisions.filter(is_successful()).select(*columns)},
        outcomes=decisions.select("request_seq", "outcome", *columns),
        rejected=get_rejected_requests(decisions),
        decided=decisions,
    )


def neighborhood_validation_error() -> Column:
    """Return a neighborhood's first row-level validation error, or null if it is valid."""
    return F.when(F.col("neighborhood_id").isNull(), "null_id").when(
        is_disallowed("school_rating", RATINGS), "bad_rating"
    )


def insert_outcome(is_duplicate_id: Column) -> Column:
    """Return the outcome of a request to add a neighborhood."""
    return F.coalesce(
        neighborhood_validation_error(),
        F.when(is_duplicate_id, "duplicate_id").otherwise(INSERTED),
    )

"""Process listing upsert requests that may also move a listing to another home."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.listing_guard import request_validation_error
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Upsert
from hearthlake.functions.logic import is_available
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import (
    top_n_per_group,
    max_before,
    with_running_aggregates,
)
from hearthlake.operators.relocation import CLOSED, TAKEN, find_rejected_moves
from hearthlake.reports.summaries import available_listings
from hearthlake.request_log import (
    INSERTED,
    MOVED,
    PUT_LISTING,
    UPDATED,
    get_rejected_requests,
    is_successful,
)
from hearthlake.schema import TABLES
from hearthlake.sources.scratch import materialize


@request_handler(PUT_LISTING)
def move_listings(db: Database) -> Change:
    """Upsert listings in request order, allowing at most one available listing per home.

    An upsert may change ``property_id``. A request is rejected if it would give a home a second
    available listing or assign a listing to a nonexistent home. Moving an available listing frees
    its previous home immediately. Existing rows are not revalidated. The outcomes include
    ``old_property_id``, the listing's home just before each request.
    """
    requests = materialize(db.requests(PUT_LISTING))
    requested_ids = distinct_keys(requests, "listing_id")
    existing_listings = materialize(
        join_to_one(
            db["listings"], requested_ids, "listing_id", "left_semi", unique=True
        )
    )
    rejected_moves = find_rejected_moves(
        _build_move_events(db, requests, existing_listings)
    ).toDF("request_seq", "refusal")
    rejection_reason = F.col("refusal")
    error = request_validation_error().when(rejection_reason == TAKEN, "second_active")
    error = error.when(rejection_reason == CLOSED, "unknown_property")
    validated = requests.join(rejected_moves, "request_seq", "left").withColumn(
        "error", error
    )

    accepted_state = F.when(
        F.col("error").isNull(), F.struct("request_seq", "property_id")
    )
    history = with_running_aggregates(
        union_all([materialize(validated), existing_listings]),
        ["listing_id", F.asc_nulls_first("request_seq")],
        old=max_before(accepted_state, ["listing_id"]),
    )
    is_same_property = F.col("old.property_id").eqNullSafe(F.col("property_id"))
    success_outcome = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(is_same_property, UPDATED)
        .otherwise(MOVED)
    )
    decisions = history.filter(F.col("request_seq").isNotNull()).withColumns(
        {
            "old_property_id": F.col("old.property_id"),
            "outcome": F.coalesce("error", success_outcome),
        }
    )
    latest_accepted = top_n_per_group(
        decisions.filter(is_successful()), ["listing_id"], [F.desc("request_seq")]
    )
    return Change(
        upserted={
            "listings": Upsert(
                latest_accepted.select(*TABLES["listings"].columns), ["listing_id"]
            )
        },
        outcomes=decisions.select(
            "request_seq", "listing_id", "property_id", "old_property_id", "outcome"
        ),
        rejected=get_rejected_requests(decisions),
        decided=decisions,
    )


def _build_move_events(
    db: Database, requests: DataFrame, existing_listings: DataFrame
) -> DataFrame:
    """Build events for valid requests, preceded by the listings they target or may conflict with."""
    valid_requests = requests.filter(request_validation_error().isNull())
    target_property_ids = distinct_keys(
        valid_requests.filter(is_available()), "property_id"
    )
    potential_conflicts = join_to_one(
        available_listings(db), target_property_ids, "property_id", "left_semi"
    )
    events = union_all(
        [
            valid_requests,
            existing_listings,
            potential_conflicts.join(existing_listings, "listing_id", "left_anti"),
        ]
    )
    has_home = F.col("property_id").isNotNull()
    return flag_present(events, db.ids("homes"), "home_known").select(
        F.col("request_seq").alias("seq"),
        F.col("listing_id").alias("member"),
        F.col("property_id").alias("slot"),
        (has_home & is_available()).alias("holds"),
        (has_home & ~F.col("home_known")).alias("closed"),
    )

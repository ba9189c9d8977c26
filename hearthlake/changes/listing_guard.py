"""Process listing requests, enforcing at most one available listing per home."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Upsert
from hearthlake.functions.logic import is_available, is_disallowed
from hearthlake.operators.exclusion import CLAIM, HOLD, PROBE, RELEASE, refused_claims
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.joins import SkewProfile, flag_present, join_to_one
from hearthlake.reports.summaries import available_listings
from hearthlake.request_log import INSERTED, PUT_LISTING, UPDATED, get_rejected_requests
from hearthlake.schema import STATUSES, TABLES
from hearthlake.sources.scratch import materialize, with_known_size


@request_handler(PUT_LISTING)
def enforce_one_active_listing(db: Database) -> Change:
    """Upsert listings in request order, rejecting a second available listing for any home.

    Existing rows are not revalidated, so a home may start with several available listings. A
    request that closes a listing can allow a later request to succeed.
    """
    decisions = materialize(
        decide_listing_requests(db, resolve_home_ids(db, db.requests(PUT_LISTING)))
    )
    upsert_rows = to_listing_rows(decisions.filter("is_final"))
    return Change(
        upserted={"listings": Upsert(upsert_rows, ["listing_id"])},
        outcomes=decisions.select(
            "request_seq",
            "listing_id",
            F.col("home_id").alias("property_id"),
            "outcome",
        ),
        rejected=get_rejected_requests(decisions),
        decided=decisions,
    )


def decide_listing_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``is_final`` to distinct requests with a resolved ``home_id``."""
    requests = with_known_size(requests)
    skew = SkewProfile(requests, "home_id", "listing_id")
    requests = flag_present(
        requests, db.ids("homes", "home_id"), "home_known", skewed_like=skew
    )
    is_valid_home_ref = (
        F.col("on_file") | F.col("home_known") | F.col("home_id").isNull()
    )
    requests = materialize(requests.withColumn("homeless", ~is_valid_home_ref))
    return resolve_listing_requests(
        db, requests, build_slot_events(requests), ["listing_id"], skew
    )


def resolve_home_ids(db: Database, requests: DataFrame) -> DataFrame:
    """Add ``on_file`` (whether the listing already exists) and the listing's immutable ``home_id``.

    An existing listing keeps its stored home. A new listing uses the home from its first request.
    """
    first_requested = (
        requests.filter(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.min_by("property_id", "request_seq").alias("first_named"))
    )
    existing = db["listings"].select(
        "listing_id", F.struct("property_id").alias("filed")
    )
    listing_exists = F.col("filed").isNotNull()
    home_id = F.when(listing_exists, F.col("filed.property_id")).otherwise(
        F.col("first_named")
    )
    listing_homes = join_to_one(
        first_requested, existing, "listing_id", unique=True
    ).select("listing_id", listing_exists.alias("on_file"), home_id.alias("home_id"))
    return join_to_one(requests, listing_homes, "listing_id")


def build_slot_events(requests: DataFrame) -> DataFrame:
    """Convert valid requests into events on each home's single available-listing slot.

    ``homeless`` flags a request that would insert a listing for a nonexistent home.
    """
    action = (
        F.when(~is_available(), RELEASE).when(F.col("homeless"), PROBE).otherwise(CLAIM)
    )
    return requests.filter(
        request_validation_error().isNull() & F.col("home_id").isNotNull()
    ).select(
        F.col("home_id").alias("slot"),
        F.col("listing_id").alias("member"),
        F.col("request_seq").alias("seq"),
        action.alias("action"),
    )


def get_initial_slot_holders(db: Database, slots: DataFrame) -> DataFrame:
    """Return the existing available listings of the homes in ``slots.slot`` as ``HOLD`` events."""
    holders = available_listings(db).selectExpr(
        "property_id AS slot", "listing_id AS member"
    )
    matched_holders = join_to_one(
        holders, distinct_keys(slots, "slot"), "slot", "left_semi"
    )
    return matched_holders.withColumn("action", F.lit(HOLD))


def resolve_listing_requests(
    db: Database,
    requests: DataFrame,
    events: DataFrame,
    key_cols: list[str],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Replay ``events`` and add ``outcome`` and ``is_final`` to each request.

    Args:
        key_cols: The columns that identify the stored row a request targets.
        skew: The skew profile of ``requests`` on ``key_cols``, if already available.
    """
    rejected_seqs = refused_claims(
        union_all([events, get_initial_slot_holders(db, events)])
    ).toDF("request_seq")
    error = F.coalesce(
        request_validation_error(),
        F.when(F.col("refused"), "second_active").when(
            F.col("homeless"), "unknown_property"
        ),
    )
    flagged = flag_present(requests, rejected_seqs, "refused", unique=True)
    validated = materialize(flagged.withColumn("error", error))
    seq_ranges = (
        validated.filter(F.col("error").isNull())
        .groupBy(*key_cols)
        .agg(
            F.min("request_seq").alias("first_seq"),
            F.max("request_seq").alias("last_seq"),
        )
    )
    is_insert = ~F.col("on_file") & (F.col("request_seq") == F.col("first_seq"))
    return join_to_one(validated, seq_ranges, key_cols, skewed_like=skew).select(
        *requests.columns,
        F.coalesce("error", F.when(is_insert, INSERTED).otherwise(UPDATED)).alias(
            "outcome"
        ),
        F.col("request_seq").eqNullSafe(F.col("last_seq")).alias("is_final"),
    )


def to_listing_rows(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert requests with a resolved ``home_id`` into rows of the listings table."""
    listings = requests.withColumn("property_id", F.col("home_id"))
    return listings.select(*TABLES["listings"].columns, *extra_cols)


def request_validation_error() -> Column:
    """Return the row-level validation error for a listing request, or null if it is valid."""
    return F.when(F.col("listing_id").isNull(), "null_id").when(
        is_disallowed("status", STATUSES), "bad_status"
    )

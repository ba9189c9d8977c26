"""The request log: table change requests, ordered by ``request_seq``.

The log is a feed with at-least-once delivery, so requests may arrive late or be duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE = "sale"
FINANCED_SALE = "financed_sale"
ADD_PROPERTY = "add_property"
IMPORT_PROPERTY = "import_property"
PUT_LISTING = "put_listing"
REASSIGN_AGENT = "reassign_agent"
ADD_NEIGHBORHOOD = "add_neighborhood"
DELETE_PROPERTY = "delete_property"
DELETE_BUYER = "delete_buyer"
DELETE_NEIGHBORHOOD = "delete_neighborhood"

# Sentinel ``request_seq`` for rows that existed before any request.
MIN_SEQ = -(2**63)

ENVELOPE_COLUMNS = ("request_seq", "requested_at", "batch_id", "kind")

PAYLOAD_COLUMNS = {
    SALE: ("buyer_id", "property_id", "amount", "interest_rate", "term_years"),
    FINANCED_SALE: ("buyer_id", "property_id", "amount"),
    ADD_PROPERTY: (
        "address",
        "price",
        "bedrooms",
        "bathrooms",
        "area_sqft",
        "agent_id",
        "neighborhood_id",
        "listing_date",
    ),
    IMPORT_PROPERTY: ("csv_line",),
    PUT_LISTING: ("listing_id", "property_id", "listing_date", "status"),
    REASSIGN_AGENT: ("agent_id", "new_agent_id"),
    ADD_NEIGHBORHOOD: (
        "neighborhood_id",
        "name",
        "school_rating",
        "air_quality_index",
        "crime_float",
    ),
    DELETE_PROPERTY: ("property_id",),
    DELETE_BUYER: ("buyer_id",),
    DELETE_NEIGHBORHOOD: ("neighborhood_id",),
}

# Outcomes of successful requests. Any other outcome is a rejection reason.
ACCEPTED = "accepted"
INSERTED = "inserted"
UPDATED = "updated"
MOVED = "moved"
REMOVED = "deleted"
SUCCESS_OUTCOMES = (ACCEPTED, INSERTED, UPDATED, MOVED, REMOVED)


def columns_for_kinds(*kinds: str) -> list[str]:
    """Return the envelope and payload columns used by the given request kinds."""
    return [
        *ENVELOPE_COLUMNS,
        *dict.fromkeys(name for kind in kinds for name in PAYLOAD_COLUMNS[kind]),
    ]


def filter_by_kind(log: DataFrame, *kinds: str) -> DataFrame:
    """Filter the log to the given kinds and the columns they use, keeping duplicates."""
    return log.filter(F.col("kind").isin(*kinds)).select(*columns_for_kinds(*kinds))


def deduplicate_requests(log: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds, deduplicated on ``request_seq``.

    On a stream, duplicates are dropped no matter how late they arrive.
    """
    return filter_by_kind(log, *kinds).dropDuplicates(["request_seq"])


def is_successful() -> Column:
    """Return a predicate that is true when the ``outcome`` column indicates success."""
    return F.col("outcome").isin(*SUCCESS_OUTCOMES)


def get_rejected_requests(decisions: DataFrame) -> DataFrame:
    """Return rejected requests, with ``outcome`` renamed to ``reason``."""
    return decisions.filter(~is_successful()).withColumnRenamed("outcome", "reason")

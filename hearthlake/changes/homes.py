"""Onboard new homes and update home prices."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.neighborhoods import detect_neighborhoods
from hearthlake.changes.rows import update_where
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database
from hearthlake.functions.clock import utc_day
from hearthlake.operators.joins import SkewProfile, flag_present
from hearthlake.operators.ordering import number_rows
from hearthlake.request_log import (
    ACCEPTED,
    ADD_PROPERTY,
    get_rejected_requests,
    is_successful,
)
from hearthlake.schema import AVAILABLE, TABLES
from hearthlake.sources.scratch import materialize

PROMOTION_FACTOR = 0.97


@request_handler(ADD_PROPERTY)
def onboard_properties(db: Database) -> Change:
    """Insert each requested home along with an initial available listing.

    The agent must exist, as must the neighborhood if one is given. If none is given, it is detected
    from the address. Accepted requests are assigned consecutive ids in request order.
    """
    requests = db.requests(ADD_PROPERTY)
    skew = SkewProfile(requests, "agent_id", "neighborhood_id")
    flagged = flag_present(requests, db.ids("agents"), "agent_known", skewed_like=skew)
    flagged = flag_present(
        flagged, db.ids("neighborhoods"), "place_known", skewed_like=skew
    )
    outcome = onboarding_outcome(F.col("agent_known"), F.col("place_known"))
    decisions = materialize(flagged.withColumn("outcome", outcome))

    accepted = decisions.filter(is_successful())
    missing_neighborhood = accepted.filter(F.col("neighborhood_id").isNull())
    last_ids = db.last_ids("homes", "listings")
    detected = detect_neighborhoods(db, missing_neighborhood, "request_seq")
    new_homes = number_new_homes(
        accepted.join(detected, "request_seq", "left"), last_ids
    )
    accepted_outcomes = new_homes.select(
        "request_seq",
        "outcome",
        "property_id",
        "neighborhood_id",
        "listing_id",
        "listing_date",
    )
    rejected_outcomes = decisions.filter(~is_successful()).select(
        "request_seq", "outcome"
    )
    outcomes = accepted_outcomes.unionByName(
        rejected_outcomes, allowMissingColumns=True
    )
    return Change(
        inserted={
            name: new_homes.select(*TABLES[name].columns)
            for name in ("homes", "listings")
        },
        counters=last_ids,
        outcomes=outcomes,
        rejected=get_rejected_requests(decisions),
        decided=outcomes.withColumns(
            {"kind": F.lit(ADD_PROPERTY), "new_id": F.col("property_id")}
        ),
    )


def onboarding_outcome(agent_exists: Column, neighborhood_exists: Column) -> Column:
    """Return the first applicable rejection reason for a new home, or ``accepted``."""
    return (
        F.when(~agent_exists, "unknown_agent")
        .when(
            F.col("neighborhood_id").isNotNull() & ~neighborhood_exists,
            "unknown_neighborhood",
        )
        .otherwise(ACCEPTED)
    )


def number_new_homes(accepted: DataFrame, last: Mapping[str, int]) -> DataFrame:
    """Assign home and listing ids and defaults to accepted requests. Requires ``detected_id``."""
    return number_rows(accepted, ["request_seq"], "number").withColumns(
        {
            "property_id": F.col("number") + last["homes"],
            "listing_id": F.col("number") + last["listings"],
            "neighborhood_id": F.coalesce("neighborhood_id", "detected_id"),
            "listing_date": F.coalesce("listing_date", utc_day("requested_at")),
            "status": F.lit(AVAILABLE),
        }
    )


def discount_price_band(
    db: Database,
    neighborhood_id: int = 12,
    low: float = 400_000,
    high: float = 600_000,
    factor: float = PROMOTION_FACTOR,
) -> Change:
    """Multiply a neighborhood's prices between ``low`` and ``high`` by ``factor``, without rounding.

    The outcomes contain the ``old_price`` of each discounted home.
    """
    in_band = (F.col("neighborhood_id") == neighborhood_id) & F.col("price").between(
        low, high
    )
    change = update_where(db, "homes", in_band, {"price": F.col("price") * factor})
    old_prices = (
        db["homes"]
        .filter(in_band)
        .select("property_id", F.col("price").alias("old_price"))
    )
    return replace(change, outcomes=old_prices, screened=True)


def build_promotion_price_report(db: Database, discounts: DataFrame) -> DataFrame:
    """Report each home's old and new price, given a promotion's updated tables and outcomes."""
    homes = db["homes"].join(discounts, "property_id", "left")
    return homes.select(
        "property_id",
        "neighborhood_id",
        F.coalesce("old_price", "price").alias("old_price"),
        "price",
        F.col("old_price").isNotNull().alias("discounted"),
    )

"""Replay neighborhood inserts and deletes, and resolve the neighborhood of each new home."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes import neighborhoods
from hearthlake.database import Database
from hearthlake.operators.frames import union_all
from hearthlake.operators.intervals import min_over_covering_intervals
from hearthlake.operators.ordering import number_rows
from hearthlake.operators.substrings import like_join
from hearthlake.plans.replay.timeline import (
    decisions,
    is_kind,
    removals,
    track_presence,
)
from hearthlake.quality import addresses
from hearthlake.request_log import (
    ADD_NEIGHBORHOOD,
    ADD_PROPERTY,
    MIN_SEQ,
    DELETE_NEIGHBORHOOD,
    REMOVED,
    columns_for_kinds,
)
from hearthlake.sources.scratch import materialize


@dataclass(frozen=True)
class NeighborhoodReplay:
    """The result of replaying neighborhood requests, which do not depend on other request kinds.

    Attributes:
        table: The final neighborhoods table.
        removals: When each deleted neighborhood was deleted.
        decisions: The outcomes of the requests to add or delete a neighborhood.
        new_homes: The requests to add a home, with ``place_known`` and ``detected_id``.
    """

    table: DataFrame
    removals: DataFrame
    decisions: DataFrame
    new_homes: DataFrame


def settle_places(db: Database) -> NeighborhoodReplay:
    requests = db.requests(ADD_NEIGHBORHOOD, DELETE_NEIGHBORHOOD, ADD_PROPERTY)
    requests = number_rows(requests, ["request_seq"], "tick")
    is_valid_add = (
        is_kind(ADD_NEIGHBORHOOD)
        & neighborhoods.neighborhood_validation_error().isNull()
    )
    tracked = track_presence(
        requests,
        db.ids("neighborhoods"),
        writes=is_valid_add,
        deletes=is_kind(DELETE_NEIGHBORHOOD),
    )
    exists = F.col("present")
    intervals = _build_validity_intervals(
        db, tracked.filter(is_valid_add & ~exists), tracked.filter("removes")
    )

    new_homes = tracked.filter(is_kind(ADD_PROPERTY))
    unassigned = new_homes.filter(F.col("neighborhood_id").isNull())
    matches = _match_neighborhoods(
        unassigned, intervals, levels=requests.count().bit_length()
    )
    enriched_homes = new_homes.join(matches, "tick", "left").select(
        *columns_for_kinds(ADD_PROPERTY), exists.alias("place_known"), "detected_id"
    )
    outcome = (
        F.when(is_kind(ADD_NEIGHBORHOOD), neighborhoods.insert_outcome(exists))
        .when(exists, REMOVED)
        .otherwise("unknown_neighborhood")
    )
    return NeighborhoodReplay(
        table=intervals.filter(F.col("until").isNull()).select(
            *db["neighborhoods"].columns
        ),
        removals=materialize(removals(tracked, "neighborhood_id")),
        decisions=decisions(
            tracked.filter(~is_kind(ADD_PROPERTY)), outcome, "neighborhood_id"
        ),
        new_homes=materialize(enriched_homes),
    )


def _build_validity_intervals(
    db: Database, inserts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return every neighborhood version with its validity interval in ``since``/``until`` ticks."""
    existing = db["neighborhoods"].withColumns(
        {"era": F.lit(MIN_SEQ), "since": F.lit(0)}
    )
    inserted = inserts.withColumnRenamed("tick", "since").select(*existing.columns)
    end_ticks = deletes.select("neighborhood_id", "era", F.col("tick").alias("until"))
    return union_all([existing, inserted]).join(
        end_ticks, ["neighborhood_id", "era"], "left"
    )


def _match_neighborhoods(
    homes: DataFrame, intervals: DataFrame, levels: int
) -> DataFrame:
    """Return the best match for each address among the neighborhoods that exist at its tick."""
    patterns = intervals.filter(F.col("name").isNotNull()).select(
        addresses.name_pattern(),
        addresses.match_priority().alias("best"),
        "since",
        F.coalesce("until", F.lit(2**levels)).alias("until"),
    )
    texts = addresses.prepare_address_texts(homes, "tick")
    matches = like_join(texts, patterns.select("pattern").distinct()).toDF(
        "tick", "pattern"
    )
    best_matches = min_over_covering_intervals(
        matches, patterns, "pattern", "best", levels
    )
    return best_matches.select(
        "tick", F.col("best.neighborhood_id").alias("detected_id")
    )

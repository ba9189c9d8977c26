"""Replay the request log as a single change."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes import agents
from hearthlake.changes.audit import audit_rows
from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import union_all
from hearthlake.plans.replay.market import (
    MarketResult,
    market_decisions,
    play_market,
    prepare_orders,
)
from hearthlake.plans.replay.places import settle_places
from hearthlake.plans.replay.retirements import find_rejected_retirements
from hearthlake.plans.replay.tables import final_tables
from hearthlake.plans.replay.timeline import decisions, is_kind
from hearthlake.request_log import (
    ADD_NEIGHBORHOOD,
    ADD_PROPERTY,
    FINANCED_SALE,
    PUT_LISTING,
    SALE,
    get_rejected_requests,
    is_successful,
)
from hearthlake.schema import AUDIT, IDENTITY_COLUMNS, REQUEST_LOG
from hearthlake.sources.scratch import materialize

logger = logging.getLogger(__name__)


@request_handler()
def replay_change_log(db: Database) -> Change:
    """Process every request in the log in sequence order, applying the rules of its own job.

    The outcomes contain ``request_seq``, ``kind``, ``outcome`` and ``row_id``, the id of the row
    that a successful request inserted, updated or deleted. Deletes of missing rows are rejected.

    Agent departures determine which homes are added, and homes determine which agents may retire.
    This circular dependency is resolved by fixed-point iteration: estimate the rejected retirements
    from the existing tables, then replay until they converge. Between replays, retirements are
    corrected until they are consistent with the current market result, so a chain of dependent
    retirements does not need one replay each. Replays after the first recompute only the homes
    affected by the corrections.
    """
    handover_requests = agents.get_handover_requests(db)
    retirements = handover_requests.filter(agents.is_retirement() & F.col("heir_known"))
    prepare_tasks = {
        "places": partial(settle_places, db),
        "orders": partial(prepare_orders, db),
        "handovers": partial(agents.settle_handovers, db, handover_requests),
    }
    places, orders, (handovers, _) = run_concurrently(db.spark, prepare_tasks).values()
    departures = materialize(
        agents.get_agent_departures(handovers.filter(is_successful()))
    )
    market, needs_replay = None, True
    while needs_replay:
        market = play_market(db, orders, places, departures, market)
        needs_replay = False
        while True:
            rejected = materialize(
                find_rejected_retirements(db, retirements, departures, market)
            )
            if agents.retirements_converged(handovers, rejected):
                break
            logger.info("Correcting retirements")
            handovers = agents.decide_handovers(handover_requests, rejected)
            needs_replay = True
            departures = materialize(
                agents.get_agent_departures(handovers.filter(is_successful()))
            )

    outcomes = [
        places.decisions,
        market_decisions(db, orders, market),
        decisions(handovers, "outcome", "agent_id"),
    ]
    log = db[REQUEST_LOG.name].dropDuplicates(["request_seq"])
    decided = log.join(union_all(outcomes), "request_seq", "left").fillna(
        "unknown_kind", ["outcome"]
    )
    output_tasks = {
        "decided": partial(materialize, decided),
        "tables": partial(final_tables, db, places, orders, market, departures),
    }
    decided, tables = run_concurrently(db.spark, output_tasks).values()
    has_generated_id = is_successful() & is_kind(SALE, FINANCED_SALE, ADD_PROPERTY)
    return Change(
        replaced=tables,
        inserted={
            AUDIT.name: audit_rows(
                market.sales.filter(is_successful()), F.col("requested_at")
            )
        },
        counters=_get_id_high_water_marks(db, decided, market),
        outcomes=decided.select(
            "request_seq",
            "kind",
            "outcome",
            F.when(is_successful(), F.col("row_id")).alias("row_id"),
        ),
        rejected=get_rejected_requests(decided),
        decided=decided.withColumn("new_id", F.when(has_generated_id, F.col("row_id"))),
    )


def _get_id_high_water_marks(
    db: Database, decided: DataFrame, market: MarketResult
) -> dict[str, int]:
    """Return the highest id ever used in each table, including ids of rows deleted later."""

    def get_written_ids(*kinds: str) -> DataFrame:
        return decided.filter(is_successful() & is_kind(*kinds)).select("row_id")

    new_ids = {
        "neighborhoods": get_written_ids(ADD_NEIGHBORHOOD),
        "homes": market.homes.select("property_id"),
        "listings": market.homes.select("listing_id").union(
            get_written_ids(PUT_LISTING)
        ),
        "sale_transactions": get_written_ids(SALE, FINANCED_SALE),
        "mortgages": get_written_ids(SALE, FINANCED_SALE),
    }
    used_ids = {name: db.ids(name).union(ids) for name, ids in new_ids.items()}
    return db.with_tables(**used_ids).last_ids(*IDENTITY_COLUMNS)

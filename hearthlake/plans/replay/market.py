"""Replay home, sale and listing requests for a given set of agent departures."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.feed import parse_records
from hearthlake.changes.homes import number_new_homes, onboarding_outcome
from hearthlake.changes.listing_guard import (
    resolve_home_ids,
    resolve_listing_requests,
    build_slot_events,
)
from hearthlake.changes.sales import last_sale_ids, assign_sale_ids, sale_outcome
from hearthlake.database import Database
from hearthlake.functions.logic import is_true
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.exclusion import CLAIM, CLEAR
from hearthlake.operators.frames import distinct_keys, union_all
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.plans.replay.places import NeighborhoodReplay
from hearthlake.plans.replay.timeline import (
    decisions,
    is_kind,
    removals,
    track_presence,
)
from hearthlake.request_log import (
    ADD_PROPERTY,
    MIN_SEQ,
    DELETE_BUYER,
    DELETE_PROPERTY,
    FINANCED_SALE,
    IMPORT_PROPERTY,
    INSERTED,
    PUT_LISTING,
    REMOVED,
    SALE,
    UPDATED,
    is_successful,
)
from hearthlake.sources.scratch import materialize, with_known_size


@dataclass(frozen=True)
class PreparedRequests:
    """Market requests after all preprocessing that does not depend on their outcomes."""

    records: DataFrame
    sales: DataFrame
    puts: DataFrame
    deletes: DataFrame
    loans: DataFrame
    buyer_removals: DataFrame
    last_ids: dict[str, int]


@dataclass(frozen=True)
class HomeAdmissions:
    """Requests to add or import a home, validated against the agents that exist at request time.

    Attributes:
        writes: The accepted requests, each with the ``property_id`` that it writes.
        refusals: The outcomes of the rejected requests.
    """

    writes: DataFrame
    refusals: DataFrame


@dataclass(frozen=True)
class MarketResult:
    """The result of replaying the market requests.

    Attributes:
        admissions: The only input to the other fields that depends on agent departures.
        tracked: The requests that reference a home, with the home's state at request time.
        home_removals: When each deleted home was deleted.
        sales: All sale requests with their outcomes and ids.
        puts: All listing upserts with their outcomes.
    """

    admissions: HomeAdmissions
    tracked: DataFrame
    home_removals: DataFrame
    sales: DataFrame
    puts: DataFrame

    @property
    def homes(self) -> DataFrame:
        """The accepted requests that add, import or delete a home."""
        return self.tracked.filter(
            is_kind(ADD_PROPERTY, IMPORT_PROPERTY) | F.col("removes")
        )

    @property
    def side_events(self) -> DataFrame:
        """The events that open or close listings as a side effect of non-listing requests."""
        return _derive_listing_events(self.tracked, self.sales)


def prepare_orders(db: Database) -> PreparedRequests:
    """Parse the requests, assign sale ids and resolve the home id of each listing upsert.

    Generated ids start above every id that the log inserts explicitly, to avoid collisions. They
    also start above every home id in existing listings, so no new home matches an orphan listing.
    """
    parsed = parse_records(db.requests(IMPORT_PROPERTY)).drop("csv_line")
    tasks = {
        "records": lambda: materialize(parsed),
        "puts": lambda: materialize(resolve_home_ids(db, db.requests(PUT_LISTING))),
        "deletes": lambda: materialize(db.requests(DELETE_PROPERTY)),
        "sales": partial(_prepare_sales, db),
        "buyers": partial(_find_buyer_deletions, db),
    }
    records, upserts, deletes, sale_inputs, buyer_removals = run_concurrently(
        db.spark, tasks
    ).values()
    sales, loans, last_ids = sale_inputs
    home_ids = (
        df.select("property_id") for df in (db["homes"], db["listings"], records)
    )
    listing_ids = (df.select("listing_id") for df in (db["listings"], upserts))
    used_ids_db = db.with_tables(
        homes=union_all(home_ids), listings=union_all(listing_ids)
    )
    last_ids = used_ids_db.last_ids("homes", "listings") | last_ids
    return PreparedRequests(
        records, sales, upserts, deletes, loans, buyer_removals, last_ids
    )


def _prepare_sales(db: Database) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return sales with ids, existing mortgages whose ids may collide, and the last used ids."""
    last_ids = last_sale_ids(db)
    loans = db["mortgages"].selectExpr(
        "mortgage_id AS transaction_id", "buyer_id", "property_id"
    )
    loans = with_known_size(
        loans.filter(F.col("transaction_id") > last_ids["sale_transactions"])
    )
    return (
        assign_sale_ids(db.requests(SALE, FINANCED_SALE), last_ids).rows,
        loans,
        last_ids,
    )


def _find_buyer_deletions(db: Database) -> DataFrame:
    """Find the first delete of each existing buyer. Buyers are never added, so later ones fail."""
    first_seq = F.min("request_seq")
    return materialize(
        db.requests(DELETE_BUYER)
        .groupBy("buyer_id")
        .agg(first_seq.alias("first_removed"), first_seq.alias("last_removed"))
        .join(db.ids("buyers"), "buyer_id", "left_semi")
    )


def play_market(
    db: Database,
    orders: PreparedRequests,
    places: NeighborhoodReplay,
    departures: DataFrame,
    earlier: MarketResult | None = None,
) -> MarketResult:
    """Compute the outcomes of the prepared requests and new homes, given agent ``departures``.

    Args:
        earlier: A previous result for different departures. Its unaffected rows are reused.
    """
    admissions = _decide_admissions(db, orders, places, departures)
    if earlier is not None:
        return _recompute_market(db, orders, admissions, earlier)
    tracked = _track_homes(_build_timeline(orders, admissions), db.ids("homes"))
    home_removals = materialize(removals(tracked, "property_id"))
    sales = _decide_sales(db, orders, tracked, home_removals)
    upserts = _decide_listing_upserts(
        db, orders, tracked, home_removals, _derive_listing_events(tracked, sales)
    )
    return MarketResult(admissions, tracked, home_removals, sales, upserts)


def _recompute_market(
    db: Database,
    orders: PreparedRequests,
    admissions: HomeAdmissions,
    previous: MarketResult,
) -> MarketResult:
    """Incrementally update the ``previous`` result for new ``admissions``.

    Homes are independent, except that deleting one frees its mortgage ids for sales of other homes.
    Only homes whose writes changed, and homes with such dependent sales, are recomputed.
    """
    writes = union_all(
        [admissions.writes.withColumn("now", F.lit(1)), previous.admissions.writes]
    )
    balance = F.sum(F.coalesce("now", F.lit(-1))).alias("balance")
    changed_writes = (
        writes.groupBy("property_id", "request_seq").agg(balance).filter("balance != 0")
    )
    changed_ids = materialize(distinct_keys(changed_writes, "property_id"))
    if changed_ids.isEmpty():
        return replace(previous, admissions=admissions)
    loans = orders.loans.join(changed_ids, "property_id", "left_semi")
    dependents = orders.sales.join(
        loans.select("transaction_id"), "transaction_id", "left_semi"
    )
    affected_ids = materialize(
        distinct_keys(union_all([changed_ids, dependents]), "property_id")
    )

    def filter_unaffected(rows: DataFrame, key: str = "property_id") -> DataFrame:
        return materialize(join_to_one(rows, affected_ids.toDF(key), key, "left_anti"))

    def track_affected_homes() -> DataFrame:
        timeline = join_to_one(
            _build_timeline(orders, admissions),
            affected_ids,
            "property_id",
            "left_semi",
        )
        existing_ids = db.ids("homes").join(affected_ids, "property_id", "left_semi")
        return _track_homes(with_known_size(timeline), with_known_size(existing_ids))

    tasks = {
        "again": track_affected_homes,
        "tracked": partial(filter_unaffected, previous.tracked),
        "sales": partial(filter_unaffected, previous.sales),
        "puts": partial(filter_unaffected, previous.puts, "home_id"),
    }
    recomputed, tracked, reused_sales, reused_upserts = run_concurrently(
        db.spark, tasks
    ).values()
    tracked = tracked.unionByName(recomputed)
    home_removals = materialize(removals(tracked, "property_id"))
    sales = _decide_sales(db, orders, recomputed, home_removals)
    upserts = _decide_listing_upserts(
        db, orders, recomputed, home_removals, _derive_listing_events(recomputed, sales)
    )
    sales = sales.unionByName(reused_sales)
    upserts = upserts.unionByName(reused_upserts)
    return MarketResult(admissions, tracked, home_removals, sales, upserts)


def market_decisions(
    db: Database, orders: PreparedRequests, market: MarketResult
) -> DataFrame:
    """Return the outcomes of all home, sale, listing and buyer requests."""
    exists = F.col("present")
    outcome = (
        F.when(
            is_kind(DELETE_PROPERTY),
            F.when(exists, REMOVED).otherwise("unknown_property"),
        )
        .when(is_kind(IMPORT_PROPERTY), F.when(exists, UPDATED).otherwise(INSERTED))
        .otherwise(F.col("outcome"))
    )
    home_requests = market.tracked.filter(
        is_kind(ADD_PROPERTY, IMPORT_PROPERTY, DELETE_PROPERTY)
    )
    return union_all(
        [
            decisions(home_requests, outcome, "property_id"),
            market.admissions.refusals,
            decisions(market.sales, "outcome", "transaction_id"),
            decisions(market.puts, "outcome", "listing_id"),
            _decide_buyer_deletes(db, orders),
        ]
    )


def _decide_admissions(
    db: Database,
    orders: PreparedRequests,
    places: NeighborhoodReplay,
    departures: DataFrame,
) -> HomeAdmissions:
    agents = db.ids("agents").join(departures, "agent_id", "left")
    agents = with_known_size(
        agents.select("agent_id", F.col("left_at").alias("first_removed"))
    )
    new_homes = _with_existence(places.new_homes, agents, "agent_known").withColumn(
        "outcome", onboarding_outcome(F.col("agent_known"), F.col("place_known"))
    )
    has_unknown_agent = F.col("agent_id").isNotNull() & ~F.col("agent_known")
    records = _with_existence(orders.records, agents, "agent_known").withColumn(
        "error", F.coalesce("error", F.when(has_unknown_agent, "unknown_agent"))
    )
    tasks = {
        "added": partial(
            number_new_homes, new_homes.filter(is_successful()), orders.last_ids
        ),
        "records": partial(with_known_size, records),
    }
    added, records = run_concurrently(db.spark, tasks).values()
    rejected = [
        new_homes.filter(~is_successful()).select("request_seq", "outcome"),
        decisions(records.filter(F.col("error").isNotNull()), "error", "property_id"),
    ]
    return HomeAdmissions(
        union_all([added, records.filter("error IS NULL")]), union_all(rejected)
    )


def _build_timeline(orders: PreparedRequests, admissions: HomeAdmissions) -> DataFrame:
    upserts = orders.puts.withColumn("property_id", F.col("home_id"))
    return union_all([admissions.writes, orders.deletes, orders.sales, upserts])


def _track_homes(timeline: DataFrame, on_file: DataFrame) -> DataFrame:
    is_write = is_kind(ADD_PROPERTY, IMPORT_PROPERTY)
    is_delete = is_kind(DELETE_PROPERTY)
    return track_presence(timeline, on_file, is_write, is_delete)


def _with_existence(requests: DataFrame, rows: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``: whether the referenced row exists and was not deleted earlier."""
    key = rows.columns[0]
    lifetimes = rows.select(key, F.struct("first_removed").alias("_life"))
    exists = F.col("_life").isNotNull() & ~is_true(
        F.expr("_life.first_removed < request_seq")
    )
    return (
        join_to_one(requests, lifetimes, key).withColumn(flag_col, exists).drop("_life")
    )


def _decide_sales(
    db: Database, orders: PreparedRequests, tracked: DataFrame, home_removals: DataFrame
) -> DataFrame:
    """Compute the outcome of each sale request.

    An existing mortgage reserves its id only until its buyer or home is deleted.
    """
    buyers = db.ids("buyers").join(orders.buyer_removals, "buyer_id", "left")
    loans = orders.loans
    for key, deleted in (
        ("buyer_id", orders.buyer_removals),
        ("property_id", home_removals),
    ):
        loans = join_to_one(
            loans, deleted.selectExpr(key, f"first_removed AS {key}_removed"), key
        )
    loans = loans.select(
        "transaction_id",
        F.least("buyer_id_removed", "property_id_removed").alias("first_removed"),
    )
    sales = tracked.filter(is_kind(SALE, FINANCED_SALE)).select(
        *orders.sales.columns, "present"
    )
    sales = _with_existence(
        _with_existence(sales, buyers, "buyer_known"), loans, "taken"
    )
    outcome = sale_outcome(F.col("buyer_known"), F.col("present"), F.col("taken"))
    return materialize(sales.select(*orders.sales.columns, outcome.alias("outcome")))


def _derive_listing_events(homes: DataFrame, sales: DataFrame) -> DataFrame:
    """Build slot events: ``CLAIM`` for a new home's listing, ``CLEAR`` for a sale or deletion."""
    claims = homes.filter(is_kind(ADD_PROPERTY)).withColumn("action", F.lit(CLAIM))
    closures = [homes.filter("removes"), sales.filter(is_successful() & is_kind(SALE))]
    events = [
        claims,
        *(requests.withColumn("action", F.lit(CLEAR)) for requests in closures),
    ]
    return union_all(events).selectExpr(
        "property_id AS slot", "listing_id AS member", "request_seq AS seq", "action"
    )


def _decide_listing_upserts(
    db: Database,
    orders: PreparedRequests,
    tracked: DataFrame,
    home_removals: DataFrame,
    side_events: DataFrame,
) -> DataFrame:
    """Compute the outcome of each listing upsert.

    An existing listing lasts until its home is first deleted; after that it is treated as new.
    A new listing is scoped to one ``era`` (the interval between deletes) of its home. A listing
    that already exists, or has no home, keeps its identity even if requests to delete a missing
    home start new eras.
    """
    upserts = join_to_one(
        tracked.filter(is_kind(PUT_LISTING)), home_removals, "property_id"
    )
    still_exists = F.col("on_file") & ~is_true(
        F.col("first_removed") < F.col("request_seq")
    )
    is_era_independent = F.col("on_file") | F.col("home_id").isNull()
    requests = upserts.withColumn("on_file", still_exists).select(
        *orders.puts.columns,
        F.when(is_era_independent, MIN_SEQ).otherwise(F.col("era")).alias("era"),
        (~is_era_independent & ~F.col("present")).alias("homeless"),
    )
    events = build_slot_events(requests).unionByName(side_events)
    return materialize(
        resolve_listing_requests(db, requests, events, ["listing_id", "era"])
    )


def _decide_buyer_deletes(db: Database, orders: PreparedRequests) -> DataFrame:
    applied_deletes = orders.buyer_removals.selectExpr("first_removed AS request_seq")
    requests = flag_present(db.requests(DELETE_BUYER), applied_deletes, "removes")
    outcome = F.when(F.col("removes"), REMOVED).otherwise("unknown_buyer")
    return decisions(requests, outcome, "buyer_id")

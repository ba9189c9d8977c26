"""Enforce one active listing per home on a stream of possibly out-of-order listing requests.

After each micro-batch, the table matches the result of processing all requests received so far in
sequence order. A home's state consists of its listings' states, which is all that is needed to
evaluate in-order requests.

A late-arriving request can invalidate existing decisions, but only those for the same home with a
higher sequence number. Each request is therefore logged with a snapshot of its listing's prior
state. A late request rolls its home back to those snapshots and replays the log only from its own
``request_seq`` onward.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlake.changes.listing_guard import to_listing_rows, decide_listing_requests
from hearthlake.changes.serving import build_decision_rows, pending_requests
from hearthlake.database import DELETED, Change, Database, Upsert
from hearthlake.operators.frames import (
    conform_to_schema,
    distinct_keys,
    create_empty_df,
    union_all,
)
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import (
    top_n_per_group,
    max_before,
    with_running_aggregates,
)
from hearthlake.request_log import (
    MIN_SEQ,
    PUT_LISTING,
    deduplicate_requests,
    is_successful,
)
from hearthlake.schema import DECISIONS, REJECTED
from hearthlake.sources.scratch import materialize
from hearthlake.sources.warehouse import Warehouse
from hearthlake.streaming.runner import publish_batches

# Request log: one row per request and ``batch_no`` that evaluated it, with the prior ``snapshot``.
LISTING_REQUESTS = "listing_requests"

# One row per listing referenced by a request. ``binding`` is its earliest home assignment,
# ``snapshot`` its last accepted version (null if none), and ``latest_seq`` its latest request.
LISTING_STATES = "listing_states"

_STATE_SCHEMA = (
    "listing_id bigint, binding struct<seq: bigint, home_id: bigint>, "
    "snapshot struct<seq: bigint, listing_date: date, status: string>, latest_seq bigint"
)


def start_listing_guard(
    requests: DataFrame, warehouse: Warehouse, trigger: Mapping | None = None
) -> StreamingQuery:
    """Start a query that upserts listings and rejected requests from ``put_listing`` requests."""
    build_change = partial(_merge_batch, warehouse.starting_point())
    deduplicated_df = deduplicate_requests(requests, PUT_LISTING)
    return publish_batches(deduplicated_df, warehouse, build_change, trigger=trigger)


def get_listings_with_last_seq(db: Database) -> DataFrame:
    """Return all listings with ``last_seq``, their last accepted ``request_seq`` (null if none)."""
    last_seq_df = _get_listing_states(db).select(
        "listing_id", F.col("snapshot.seq").alias("last_seq")
    )
    return db["listings"].join(last_seq_df, "listing_id", "left")


def _merge_batch(start: Database, db: Database, batch: DataFrame) -> Change:
    batch = pending_requests(start.with_tables(change_requests=batch), (PUT_LISTING,))
    states_df, requests_df = _rewind_to_cutoffs(
        db, materialize(_get_affected_states(start, db, batch)), batch
    )
    enriched_df = join_to_one(requests_df, states_df, "listing_id").withColumns(
        {"home_id": F.col("binding.home_id"), "on_file": F.col("snapshot").isNotNull()}
    )
    db_at_cutoff = start.apply(
        Change(upserted={"listings": _build_listings_upsert(states_df)})
    )
    accepted_snapshot = F.when(
        is_successful(), _build_snapshot_struct(F.col("request_seq"))
    )
    decisions_df = with_running_aggregates(
        materialize(decide_listing_requests(db_at_cutoff, enriched_df)),
        ["listing_id", "request_seq"],
        earlier=max_before(accepted_snapshot, ["listing_id"]),
    ).withColumn("snapshot", F.coalesce("earlier", "snapshot"))

    keyed_df = decisions_df.filter(F.col("listing_id").isNotNull())
    new_states_df = materialize(
        keyed_df.groupBy("listing_id").agg(
            F.min("binding").alias("binding"),
            F.max(F.coalesce(accepted_snapshot, "snapshot")).alias("snapshot"),
            F.max("request_seq").alias("latest_seq"),
        )
    )
    batch_no = db.counters.get(LISTING_REQUESTS, 0) + 1
    log_df = keyed_df.select(
        *batch.columns, "snapshot", F.lit(batch_no).alias("batch_no")
    )
    flagged_df = decisions_df.withColumns(
        {"reason": F.col("outcome"), DELETED: is_successful()}
    )
    rejected_df = conform_to_schema(flagged_df, REJECTED.types | {DELETED: "boolean"})
    return Change(
        inserted={LISTING_REQUESTS: log_df},
        upserted={
            LISTING_STATES: Upsert(new_states_df, ["listing_id"]),
            "listings": _build_listings_upsert(new_states_df),
            REJECTED.name: Upsert(rejected_df, ["request_seq"]),
            DECISIONS.name: Upsert(
                build_decision_rows(db, decisions_df), ["request_seq"]
            ),
        },
        counters={LISTING_REQUESTS: batch_no},
        screened=True,
    )


def _get_listing_states(db: Database) -> DataFrame:
    return (
        db[LISTING_STATES]
        if LISTING_STATES in db
        else create_empty_df(db.spark, _STATE_SCHEMA)
    )


def _get_affected_states(start: Database, db: Database, batch: DataFrame) -> DataFrame:
    """Return the states of the batch's listings and of all other listings for the same homes.

    Each state includes a ``cutoff``, the lowest new ``request_seq`` for its home. If a new listing's
    first request arrives late, it can reassign the listing to another home and then affects both.
    """

    def build_binding(seq: Column) -> Column:
        return F.struct(seq.alias("seq"), F.col("property_id").alias("home_id")).alias(
            "binding"
        )

    def merge_states(*dfs: DataFrame) -> DataFrame:
        min_aggs = (F.min(name).alias(name) for name in ("binding", "cutoff"))
        max_aggs = (
            F.max(name).alias(name) for name in ("snapshot", "latest_seq", "lane")
        )
        return union_all(dfs).groupBy("listing_id").agg(*min_aggs, *max_aggs)

    seq = F.col("request_seq")
    stored_df = _get_listing_states(db).withColumn("lane", _build_conflict_key())
    initial_snapshot = _build_snapshot_struct(F.lit(None).cast("bigint")).alias(
        "snapshot"
    )
    initial_df = start["listings"].select(
        "listing_id", build_binding(F.lit(MIN_SEQ)), initial_snapshot
    )
    existing_df = union_all([stored_df, initial_df]).join(
        distinct_keys(batch, "listing_id"), "listing_id", "semi"
    )
    incoming_df = batch.select("listing_id", build_binding(seq), seq.alias("cutoff"))
    batch_states_df = materialize(
        merge_states(existing_df, incoming_df.filter(F.col("listing_id").isNotNull()))
    )

    conflict_keys_df = batch_states_df.select(
        "cutoff", F.explode(F.array("lane", _build_conflict_key())).alias("lane")
    )
    cutoffs_df = conflict_keys_df.groupBy("lane").agg(F.min("cutoff").alias("cutoff"))
    all_states_df = union_all(
        [
            stored_df,
            batch_states_df.drop("cutoff").withColumn("lane", _build_conflict_key()),
        ]
    )
    return merge_states(join_to_one(all_states_df, cutoffs_df, "lane", "inner")).drop(
        "lane"
    )


def _rewind_to_cutoffs(
    db: Database, states_df: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the states rolled back to their cutoffs, and all requests from those cutoffs onward."""
    rollback_df = states_df.filter(F.col("latest_seq") > F.col("cutoff")).select(
        "listing_id", "cutoff"
    )
    (min_cutoff,) = rollback_df.agg(F.min("cutoff")).first()
    if min_cutoff is None:
        return states_df, batch
    seq = F.col("request_seq")
    recent_df = join_to_one(
        db[LISTING_REQUESTS].filter(seq > min_cutoff),
        rollback_df,
        "listing_id",
        "inner",
    )
    after_cutoff_df = recent_df.filter(seq > F.col("cutoff"))
    replay_df = materialize(
        top_n_per_group(after_cutoff_df, ["request_seq"], [F.desc("batch_no")])
    )
    first_replayed = F.min(F.struct(seq, "snapshot")).alias("reopened")
    rewound_df = states_df.join(
        replay_df.groupBy("listing_id").agg(first_replayed), "listing_id", "left"
    )
    snapshot = F.expr("if(reopened IS NULL, snapshot, reopened.snapshot)")
    requests_df = batch.unionByName(replay_df.select(*batch.columns))
    return rewound_df.withColumn("snapshot", snapshot).drop("reopened"), requests_df


def _build_conflict_key() -> Column:
    """Build the key on which requests can conflict: ``home_id``, or ``listing_id`` if it is null."""
    fallback_id = F.when(F.col("binding.home_id").isNull(), F.col("listing_id"))
    return F.struct(
        F.col("binding.home_id").alias("home_id"), fallback_id.alias("listing_id")
    )


def _build_snapshot_struct(seq: Column) -> Column:
    return F.struct(seq.alias("seq"), "listing_date", "status")


def _build_listings_upsert(states_df: DataFrame) -> Upsert:
    """Build an upsert that syncs listings to ``states_df``, deleting those with no snapshot."""
    flattened_df = states_df.select(
        "*", "binding.home_id", "snapshot.listing_date", "snapshot.status"
    )
    flagged_df = flattened_df.withColumn(DELETED, F.col("snapshot").isNull())
    return Upsert(to_listing_rows(flagged_df, DELETED), ["listing_id"])

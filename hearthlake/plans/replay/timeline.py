"""Track whether a row exists as of each request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.functions.logic import is_true
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import max_before, with_running_aggregates
from hearthlake.request_log import MIN_SEQ
from hearthlake.sources.scratch import materialize

# Maximum number of write and delete events per key to join onto each request as arrays.
HISTORY_LIMIT = 100


def track_presence(
    requests: DataFrame, on_file: DataFrame, writes: Column, deletes: Column
) -> DataFrame:
    """Add the state of each request's target row as of that request.

    ``present`` is whether the row exists, and ``removes`` is whether this request deletes it.
    ``era`` is the sequence number of the most recent prior delete, so it identifies one lifetime
    of the row. Only requests for hot keys are sorted.

    Args:
        on_file: Single-column DataFrame of the keys that exist initially.
        writes: True if the row exists after the request.
        deletes: True if the row no longer exists after the request.
    """
    (key,) = on_file.columns
    seq = F.col("request_seq")
    event_seqs = {"_written": F.when(writes, seq), "_deleted": F.when(deletes, seq)}
    events = (
        requests.filter(writes | deletes)
        .withColumns(event_seqs)
        .select(key, *event_seqs)
    )
    # Requests with a null key also share one history, which an equi-join would not match.
    is_hot_key = (F.col("count") > HISTORY_LIMIT) | F.col(key).isNull()
    hot_keys = events.groupBy(key).count().filter(is_hot_key)
    hot_keys = materialize(hot_keys.select(F.struct(key).alias("_key")))
    if hot_keys.isEmpty():
        tracked = _join_prior_events(requests, events, on_file)
    else:
        keyed_requests, events = (
            df.withColumn("_key", F.struct(key)) for df in (requests, events)
        )
        cold_inputs = (
            join_to_one(df, hot_keys, "_key", "left_anti").drop("_key")
            for df in (keyed_requests, events)
        )
        hot_requests = materialize(
            join_to_one(keyed_requests, hot_keys, "_key", "left_semi").drop("_key")
        )
        prior_seqs = {
            name: max_before(event_seq, [key]) for name, event_seq in event_seqs.items()
        }
        hot_tracked = with_running_aggregates(
            flag_present(hot_requests, on_file, "_on_file"), [key, seq], **prior_seqs
        )
        tracked = _join_prior_events(*cold_inputs, on_file).unionByName(hot_tracked)
    last_write_seq = F.coalesce("_written", F.when(F.col("_on_file"), MIN_SEQ))
    is_present = last_write_seq.isNotNull() & ~is_true(
        F.col("_deleted") > last_write_seq
    )
    return materialize(
        tracked.select(
            *requests.columns,
            is_present.alias("present"),
            (is_present & deletes).alias("removes"),
            F.coalesce("_deleted", F.lit(MIN_SEQ)).alias("era"),
        )
    )


def _join_prior_events(
    requests: DataFrame, events: DataFrame, on_file: DataFrame
) -> DataFrame:
    """Add ``_on_file`` and the most recent prior event of each type, using a single join."""
    key, *event_cols = events.columns
    histories = (
        union_all([events, on_file.withColumn("_on_file", F.lit(True))])
        .repartition(key)
        .groupBy(key)
        .agg(
            F.max("_on_file").alias("_on_file"),
            *(F.collect_list(c).alias(c) for c in event_cols),
        )
    )
    prior_seqs = {
        c: F.expr(f"array_max(filter({c}, seq -> seq < request_seq))")
        for c in event_cols
    }
    return join_to_one(requests, histories, key).withColumns(prior_seqs)


def removals(tracked: DataFrame, key: str) -> DataFrame:
    """Return the sequence numbers of the first and last delete for each deleted key."""
    seq = F.col("request_seq")
    deletes_by_key = tracked.filter("removes").groupBy(key)
    return deletes_by_key.agg(
        F.min(seq).alias("first_removed"), F.max(seq).alias("last_removed")
    )


def decisions(requests: DataFrame, outcome: Column | str, row_id: str) -> DataFrame:
    """Select each request's sequence number, ``outcome`` and target row id."""
    outcome = F.col(outcome) if isinstance(outcome, str) else outcome
    return requests.select(
        "request_seq", outcome.alias("outcome"), F.col(row_id).alias("row_id")
    )


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)

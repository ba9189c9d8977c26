"""Resolve each group of handover requests in a single pass, regardless of their dependencies.

A request can only affect requests that reference one of its two agents. Requests therefore form
independent groups (connected components). They are repartitioned by group, and each group is
processed in ``request_seq`` order.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hearthlake.operators.joins import join_to_one
from hearthlake.operators.linked_rows import with_component_id
from hearthlake.request_log import ACCEPTED
from hearthlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN_REPLACEMENT = "unknown_replacement"
ACTIVE_LISTINGS = "active_listings"

COUNTS = ["home_cnt", "on_market_cnt"]

# Maximum number of requests in a group that one task loads. The caller handles larger groups.
MAX_GROUP_CALLS = 20_000

_SUCCESSION = ["left_at", "heir", "final_agent_id", "handover_cnt"]
_MAX_ROWS_PER_BATCH = 10_000


def split_by_group_size(requests: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split requests by whether their group fits in one task.

    Returns:
        The requests that fit, with a ``group`` column, and the rest (``None`` if there are none).
    """
    successor_id = F.when(F.col("heir_known"), F.col("new_agent_id"))
    # A request that references no agent affects no other request, so it can go in any group.
    source_node = F.coalesce("agent_id", successor_id, "request_seq")
    grouped = with_component_id(
        requests, source_node, F.coalesce(successor_id, source_node)
    )
    large_groups = (
        grouped.groupBy("group").count().where(F.col("count") > MAX_GROUP_CALLS)
    )
    if large_groups.isEmpty():
        return grouped, None
    large_groups = materialize(large_groups.select("group"))
    large_group_requests = join_to_one(
        grouped, large_groups, "group", "left_semi"
    ).select(*requests.columns)
    return join_to_one(grouped, large_groups, "group", "left_anti"), materialize(
        large_group_requests
    )


def resolve_handover_groups(
    grouped: DataFrame, holdings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with ``blocked`` and ``outcome``, and departing agents' successor chains.

    Args:
        holdings: The ``COUNTS`` for each ``agent_id`` before any request is applied.
    """
    requests = grouped.join(holdings, "agent_id", "left").fillna(0, COUNTS)
    null_cols = {name: F.lit(None).cast("bigint") for name in _SUCCESSION}
    requests = requests.withColumns(
        {"blocked": F.lit(False), "outcome": F.lit(ACCEPTED), **null_cols}
    )
    schema = to_arrow_schema(requests.schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = (list(group) for _, group in groupby(rows, itemgetter("group")))
        resolved_rows = (
            request for group in groups for request in _resolve_group(group)
        )
        for chunk in batched(resolved_rows, _MAX_ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    sorted_requests = requests.repartition("group").sortWithinPartitions(
        "group", "request_seq"
    )
    resolved = materialize(
        sorted_requests.mapInArrow(resolve_partition, requests.schema)
    )
    return (
        resolved.select(*grouped.drop("group").columns, "blocked", "outcome"),
        resolved.where(F.col("left_at").isNotNull()).select(
            "agent_id", *_SUCCESSION, *COUNTS
        ),
    )


def _resolve_group(requests: list[dict]) -> list[dict]:
    """Resolve one group in place, setting succession fields on each request that removes an agent."""
    departures, inherited_counts = {}, Counter()
    for request in requests:
        agent_id, successor_id = request["agent_id"], request["new_agent_id"]
        request.update(
            {name: request[name] + inherited_counts[agent_id, name] for name in COUNTS}
        )
        request["blocked"] = agent_id == successor_id and request["on_market_cnt"] > 0
        if not request["heir_known"] or successor_id in departures:
            request["outcome"] = UNKNOWN_REPLACEMENT
        elif request["blocked"]:
            request["outcome"] = ACTIVE_LISTINGS
        elif agent_id is not None and agent_id not in departures:
            departures[agent_id] = request
            request.update(
                left_at=request["request_seq"],
                heir=None if successor_id == agent_id else successor_id,
            )
            inherited_counts.update(
                {(successor_id, name): request[name] for name in COUNTS}
            )
    # A successor leaves after the agents they replace, so reverse order resolves successors first.
    for request in reversed(departures.values()):
        next_hop = departures.get(
            request["heir"], {"final_agent_id": request["heir"], "handover_cnt": 0}
        )
        request["final_agent_id"] = next_hop["final_agent_id"]
        request["handover_cnt"] = next_hop["handover_cnt"] + 1
    return requests

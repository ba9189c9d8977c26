"""Exactly-once request processing that tolerates duplicate and late-arriving log entries.

An operation's decisions are stored in a ledger table that is updated together with the other
tables, so they are always part of the database state. Later runs skip requests already in the
ledger. A high-water mark would miss late-arriving requests.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Change, Database
from hearthlake.operators.frames import conform_to_schema
from hearthlake.operators.joins import join_to_one
from hearthlake.schema import DECISIONS, REQUEST_LOG

type Operation = Callable[..., Change]


def request_handler(
    *kinds: str, ledger: str = DECISIONS.name
) -> Callable[[Operation], Operation]:
    """Wrap an operation to read only pending requests and append its decisions to ``ledger``.

    If ``kinds`` is empty, all request kinds are handled. The wrapper's ``pending`` function
    returns the requests it would process.
    """

    def decorator(operation: Operation) -> Operation:
        @wraps(operation)
        def wrapper(db: Database, **options) -> Change:
            change = operation(
                db.with_tables(change_requests=wrapper.pending(db)), **options
            )
            decisions = build_decision_rows(db, change.decided)
            return replace(change, inserted={**change.inserted, ledger: decisions})

        wrapper.pending = partial(pending_requests, kinds=kinds, ledger=ledger)
        return wrapper

    return decorator


def pending_requests(
    db: Database, kinds: tuple[str, ...] = (), ledger: str = DECISIONS.name
) -> DataFrame:
    """Return the requests with no decision in ``ledger``, optionally filtered by ``kinds``."""
    request_log = db[REQUEST_LOG.name]
    kind_filter = F.col("kind").isin(*kinds) if kinds else F.lit(True)
    if ledger not in db:
        return request_log.filter(kind_filter)
    processed = db[ledger].filter(kind_filter).select("request_seq")
    return join_to_one(
        request_log.filter(kind_filter),
        processed,
        "request_seq",
        "left_anti",
        unique=True,
    )


def current_run(db: Database) -> int:
    """Return the run number for new decisions. The stored counter tracks completed runs."""
    return db.counters.get(DECISIONS.name, 0) + 1


def build_decision_rows(db: Database, decisions: DataFrame) -> DataFrame:
    return conform_to_schema(
        decisions.withColumn("run_no", F.lit(current_run(db))), DECISIONS.types
    )

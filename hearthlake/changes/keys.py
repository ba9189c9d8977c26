"""Update the primary keys of parent tables. Updates never cascade to foreign keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Change, Database
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import union_all
from hearthlake.quality.screening import (
    REJECTED_ROWS,
    STILL_REFERENCED,
    format_violations,
    count_references,
)
from hearthlake.request_log import UPDATED
from hearthlake.schema import IDENTITY_COLUMNS
from hearthlake.sources.scratch import materialize

PARENT_TABLES = ("agents", "neighborhoods", "buyers", "homes")


def update_parent_keys(db: Database, tables: Sequence[str] = PARENT_TABLES) -> Change:
    """Shift the id of each unreferenced row into the range just above its table's current ids.

    The ranges do not overlap, so new ids cannot collide with existing ones. Rejected updates are
    appended to ``refused_rows``. The outcomes contain one row per old id.
    """
    key_updates = run_concurrently(
        db.spark, {name: partial(_decide_key_updates, db, name) for name in tables}
    )
    outcomes = [
        df.select(
            F.lit(name).alias("table_name"),
            "old_id",
            "child_cnt",
            "outcome",
            F.col(IDENTITY_COLUMNS[name]).alias("stored_id"),
        )
        for name, df in key_updates.items()
    ]
    reasons = F.array("outcome").alias("reasons")
    violations = [
        format_violations(
            name, df.filter("child_cnt > 0").select("old_id", "new_id", reasons)
        )
        for name, df in key_updates.items()
    ]
    return Change(
        replaced={
            name: df.select(*db[name].columns) for name, df in key_updates.items()
        },
        inserted={
            REJECTED_ROWS: union_all(violations).withColumn(
                "step", F.lit("update_parent_keys")
            )
        },
        outcomes=union_all(outcomes),
        screened=True,
    )


def _decide_key_updates(db: Database, name: str) -> DataFrame:
    key = IDENTITY_COLUMNS[name]
    id_offset = db[name].agg(F.max(key) - F.min(key) + 1).scalar()
    is_unreferenced = F.col("child_cnt").isNull()
    with_ref_counts = db[name].join(count_references(db, name), key, "left")
    return materialize(
        with_ref_counts.withColumns(
            {"old_id": F.col(key), "new_id": F.col(key) + id_offset}
        ).withColumns(
            {
                key: F.when(is_unreferenced, F.col("new_id")).otherwise(
                    F.col("old_id")
                ),
                "outcome": F.when(is_unreferenced, UPDATED).otherwise(STILL_REFERENCED),
                "child_cnt": F.coalesce("child_cnt", F.lit(0)),
            }
        )
    )

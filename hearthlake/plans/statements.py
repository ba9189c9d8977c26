"""Publish a series of bulk inserts and updates, skipping those that violate a constraint."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.database import Change, Database
from hearthlake.operators.frames import create_literal_df
from hearthlake.quality.screening import (
    REJECTED_ROWS,
    SECOND_ACTIVE,
    STILL_REFERENCED,
    find_violations,
)
from hearthlake.sources.scratch import materialize
from hearthlake.sources.warehouse import Warehouse

# Maps each constraint category to a regex matching its violation reasons.
RULE_KINDS = {
    "bad_key": "^(null|duplicate)_key$",
    "bad_unique": "^duplicate_(?!key$)",
    "bad_domain": "^bad_",
    "bad_reference": f"^unknown_|^{STILL_REFERENCED}$",
    "second_active": f"^{SECOND_ACTIVE}$",
}


def publish_statement(
    warehouse: Warehouse,
    step: str,
    table: str,
    build_change: Callable[[Database, str], Change],
) -> DataFrame:
    """Publish the insert or update from ``build_change(db, table)`` if all its rows are valid.

    Otherwise, append the invalid rows and their reasons to ``refused_rows`` and leave all other
    tables unchanged. Returns one summary row with ``row_cnt``, the invalid row count for each of
    ``RULE_KINDS``, ``published``, and ``rows_after``, the table's row count as read back.
    """

    def build_validated_change(db: Database) -> Change:
        change = build_change(db, table)
        violations = materialize(find_violations(db, change))
        violation_counts = (
            violations.agg(*(_count_violations(kind) for kind in RULE_KINDS))
            .first()
            .asDict()
        )
        is_valid = not any(violation_counts.values())
        metrics = {"row_cnt": change.affected.count(), **violation_counts}
        ddl = ", ".join([*(f"{name} bigint" for name in metrics), "published boolean"])
        summary = create_literal_df(db.spark, [{**metrics, "published": is_valid}], ddl)
        if is_valid:
            return replace(change, outcomes=summary, screened=True)
        rejected = violations.withColumn("step", F.lit(step))
        return Change(inserted={REJECTED_ROWS: rejected}, outcomes=summary)

    result = warehouse.run(step, build_validated_change)
    return result.outcomes.withColumn(
        "rows_after", F.lit(result.db[table].count()).cast("bigint")
    )


def _count_violations(kind: str) -> Column:
    has_violation = F.exists("reasons", lambda reason: reason.rlike(RULE_KINDS[kind]))
    return F.count_if(has_violation).alias(kind)

"""Inserts with row-by-row semantics: a constraint violation rejects only the offending row.

A rejected row reserves none of its unique key values, so later rows can still use them.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.rows import (
    assign_missing_ids,
    fill_missing_columns_and_ids,
    insert_prepared_rows,
)
from hearthlake.database import Change, Database
from hearthlake.functions.logic import is_available, is_disallowed
from hearthlake.operators.first_come import select_winning_claims
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import SkewProfile, flag_present, join_to_one
from hearthlake.operators.ordering import number_rows
from hearthlake.quality.screening import REJECTED_ROWS, SECOND_ACTIVE, format_violations
from hearthlake.request_log import INSERTED, is_successful
from hearthlake.schema import DOMAINS, TABLES
from hearthlake.sources.scratch import materialize


def insert_each(
    db: Database,
    table: str,
    rows: DataFrame,
    order_by: Sequence[str],
    logged_at: datetime | None = None,
) -> Change:
    """Insert the rows that would satisfy the table's constraints if inserted sequentially.

    Missing columns, ids and auditing are handled as in ``insert_select``. Rejected rows are
    appended to ``refused_rows``. The outcomes contain each input row with its 1-based ``row_no``
    and the first ``outcome`` that applies: ``null_id``, ``bad_<column>``, ``duplicate_id``,
    ``duplicate_<column>``, ``second_active``, ``unknown_<parent>`` or ``inserted``. On a conflict
    with an existing or newly inserted row, ``held_by`` is that row's first key column.

    Args:
        order_by: Columns of ``rows`` that define the insert order; they need not exist in the
            table. Sorted ascending with nulls last, using the table's columns as tiebreakers.
    """
    columns = db[table].columns
    sort_order = [
        F.asc_nulls_last(name) for name in dict.fromkeys([*order_by, *columns])
    ]
    candidates = number_rows(
        fill_missing_columns_and_ids(db, table, rows, *order_by), sort_order, "row_no"
    )
    decisions = materialize(
        _decide_inserts(db, table, candidates.select("row_no", *columns))
    )
    change = insert_prepared_rows(
        db, table, decisions.filter(is_successful()).select(*columns), logged_at
    )
    rejected = decisions.filter(~is_successful()).select(
        *columns, F.array("outcome").alias("reasons")
    )
    rejected = format_violations(table, rejected).withColumn(
        "step", F.lit("insert_each")
    )
    inserted = {**change.inserted, REJECTED_ROWS: rejected}
    return replace(change, inserted=inserted, outcomes=decisions, screened=True)


def register_sellers(db: Database) -> Change:
    """Rebuild the manually maintained sellers table, keeping rows that satisfy all constraints.

    Rows are deduplicated and missing ids assigned first. They are then inserted in id order, and
    the full result is revalidated before it is published.
    """
    id_assignment = assign_missing_ids(db)
    empty_sellers = db["sellers"].limit(0)
    order_by = ["seller_id", "property_id", "email", "name"]
    candidates = id_assignment.replaced["sellers"]
    change = insert_each(
        db.with_tables(sellers=empty_sellers), "sellers", candidates, order_by
    )
    return replace(
        change,
        replaced={"sellers": empty_sellers},
        counters=id_assignment.counters,
        screened=False,
    )


def _decide_inserts(db: Database, table: str, candidates: DataFrame) -> DataFrame:
    validated = materialize(
        _with_foreign_key_error(db, table, candidates).withColumn(
            "flaw", _row_validation_error(table)
        )
    )
    is_valid = F.coalesce("flaw", "unknown_parent").isNull().alias("is_sound")
    candidate_keys = _explode_unique_keys(
        table, validated, F.col("row_no").alias("turn"), is_valid
    )

    # Existing rows take precedence. They are not revalidated, so they may have duplicate keys.
    lookup_keys = candidate_keys.select("slot").distinct()
    existing_keys = (
        _explode_unique_keys(table, db[table])
        .groupBy("slot")
        .agg(F.min("holder").alias("holder"))
    )
    existing_keys = materialize(
        existing_keys.join(lookup_keys, "slot", "left_semi").withColumn(
            "turn", F.lit(0)
        )
    )
    skew = SkewProfile(candidate_keys, "slot")
    existing_conflicts = join_to_one(
        candidate_keys,
        existing_keys.select("slot"),
        "slot",
        "left_semi",
        skewed_like=skew,
    )
    accepted_keys = select_winning_claims(
        candidate_keys.filter("is_sound").join(
            existing_conflicts.select("turn"), "turn", "left_anti"
        )
    )

    key_owners = union_all([existing_keys, accepted_keys]).selectExpr(
        "slot", "holder AS held_by", "turn AS held_since"
    )
    conflicts = join_to_one(
        candidate_keys, key_owners, "slot", "inner", skewed_like=skew
    )
    conflicts = conflicts.filter(F.col("held_since") < F.col("turn"))
    first_conflict = F.min(F.struct("slot.rule", "held_by")).alias("clash")
    conflicts = conflicts.groupBy(F.col("turn").alias("row_no")).agg(first_conflict)
    conflict_reason = F.get(
        F.lit(list(_unique_key_expressions(table))), F.col("clash.rule")
    )
    outcome = F.coalesce(
        "flaw", conflict_reason, "unknown_parent", F.lit(INSERTED)
    ).alias("outcome")
    return validated.join(conflicts, "row_no", "left").select(
        *candidates.columns, outcome, "clash.held_by"
    )


def _unique_key_expressions(table: str) -> dict[str, Column]:
    """Map each unique constraint's rejection reason to its key expression, cast to string."""
    key_columns = [F.col(column).cast("string") for column in TABLES[table].key]
    expressions = {
        "duplicate_id": F.concat(*(F.concat(part, F.lit(",")) for part in key_columns))
    }
    for column in TABLES[table].unique:
        expressions[f"duplicate_{column.removesuffix('_id')}"] = F.col(column).cast(
            "string"
        )
    if table == "listings":
        expressions[SECOND_ACTIVE] = F.when(
            is_available(), F.col("property_id").cast("string")
        )
    return expressions


def _explode_unique_keys(
    table: str, rows: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Emit a ``slot`` per non-null unique key of each row, with its first key column as ``holder``."""
    exploded_keys = F.posexplode(
        F.array(*_unique_key_expressions(table).values())
    ).alias("rule", "value")
    key_rows = rows.select(
        *extra_columns, F.col(TABLES[table].key[0]).alias("holder"), exploded_keys
    )
    key_rows = key_rows.filter(F.col("value").isNotNull())
    return key_rows.withColumn("slot", F.struct("rule", "value")).drop("rule", "value")


def _row_validation_error(table: str) -> Column:
    """Return a row's first null-key or domain violation, or null if it has none."""
    error = F.when(F.exists(F.array(*TABLES[table].key), F.isnull), "null_id")
    for domain in DOMAINS:
        if domain.table == table:
            error = error.when(
                is_disallowed(domain.column, domain.allowed), f"bad_{domain.column}"
            )
    return error


def _with_foreign_key_error(db: Database, table: str, rows: DataFrame) -> DataFrame:
    """Add ``unknown_parent``: the row's first foreign key violation, or null if it has none."""
    foreign_keys = db.links(table=table)
    skew = SkewProfile(rows, *(fk.column for fk in foreign_keys))
    reasons = [F.lit(None).cast("string")]
    for fk in foreign_keys:
        flag_column = f"{fk.column}_known"
        rows = flag_present(
            rows, db.ids(fk.parent, fk.column), flag_column, skewed_like=skew
        )
        is_orphan = F.col(fk.column).isNotNull() & ~F.col(flag_column)
        reasons.append(F.when(is_orphan, f"unknown_{fk.column.removesuffix('_id')}"))
    return rows.withColumn("unknown_parent", F.coalesce(*reasons))

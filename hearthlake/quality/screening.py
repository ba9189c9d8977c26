"""Row-level validation against schema constraints, run before rows are loaded or written."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.database import DELETED, Change, Database
from hearthlake.functions.logic import is_available, is_disallowed
from hearthlake.operators.frames import (
    conform_to_schema,
    distinct_keys,
    create_empty_df,
    union_all,
)
from hearthlake.operators.joins import SkewProfile, flag_present
from hearthlake.reports.summaries import active_listings_by_home
from hearthlake.schema import BASE_TABLES, DOMAINS, IDENTITY_COLUMNS, TABLES
from hearthlake.sources.scratch import with_known_size

SECOND_ACTIVE = "second_active"
STILL_REFERENCED = "still_referenced"

# Table of rejected rows. It has the output columns of ``find_violations`` plus ``step``.
REJECTED_ROWS = "refused_rows"


def find_violations(db: Database, change: Change) -> DataFrame:
    """Return a change's rows that violate a constraint, as JSON, with their table and reasons.

    Updates are checked only against constraints on the columns they set. In a replaced table, only
    rows that were not already present are checked. Keys that the change removes are also reported
    if other rows still reference them.
    """
    after = db.apply(replace(change, rejected=None))
    violations = [
        create_empty_df(
            db.spark, "table_name string, row string, reasons array<string>"
        )
    ]
    for name in change.tables:
        if name not in BASE_TABLES:
            continue
        for rows, columns in _iter_written_rows(db, change, name):
            flagged = with_violations(after, name, rows, columns)
            if name == "listings" and {"status", "property_id"} & set(columns):
                flagged = _flag_duplicate_active_listings(after, flagged)
            violations.append(
                format_violations(name, flagged.filter(F.size("reasons") > 0))
            )
        if after.links(parent=name) and _may_remove_keys(change, name):
            violations.append(
                format_violations(name, _find_removed_referenced_keys(db, after, name))
            )
    return union_all(violations)


def _iter_written_rows(
    db: Database, change: Change, name: str
) -> Iterator[tuple[DataFrame, Collection[str]]]:
    """Yield each batch of rows that a change writes to a table, with the columns it sets."""
    table = change.replaced.get(name, db[name])
    if name in change.replaced:
        yield table.exceptAll(
            conform_to_schema(db[name], dict(table.dtypes))
        ), table.columns
    for edit in change.edited.get(name, ()):
        if edit.assignments:
            yield edit.touched(table), edit.assignments
        table = edit.applied_to(table)
    if name in change.upserted:
        yield change.upserted[name].live_rows, table.columns
    if name in change.inserted:
        yield change.inserted[name], table.columns


def _may_remove_keys(change: Change, name: str) -> bool:
    assignments = (edit.assignments for edit in change.edited.get(name, ()))
    return (
        name in change.replaced
        or any(
            not columns or IDENTITY_COLUMNS[name] in columns for columns in assignments
        )
        or (name in change.upserted and DELETED in change.upserted[name].rows.columns)
    )


def with_violations(
    db: Database,
    name: str,
    rows: DataFrame,
    columns: Collection[str] | None = None,
    known: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a ``reasons`` array of violated constraints to the given rows of table ``db[name]``.

    Primary key and unique constraints are checked against the whole table, and foreign keys against
    the parent tables in ``db``. Invalid values are found first, using only the constrained columns,
    so the full rows need no shuffle as long as there are few such values.

    Args:
        columns: Check only the constraints that involve one of these columns.
        known: Precomputed invalid values by reason, used instead of searching for them.
    """
    table, invalid_values = TABLES[name], {}
    checked_columns = set(rows.columns if columns is None else columns)
    unique_keys = {"duplicate_key": table.key} | {
        f"duplicate_{c}": [c] for c in table.unique
    }
    unique_keys = {
        reason: key for reason, key in unique_keys.items() if checked_columns & set(key)
    }
    for reason, key in unique_keys.items():
        counts = db[name].dropna(subset=key).groupBy(*key).count()
        invalid_values[reason] = counts.filter(F.col("count") > 1).select(*key)
    for fk in db.links(table=name):
        if fk.column in checked_columns:
            child_keys = distinct_keys(rows, fk.column)
            parent_keys = db.ids(fk.parent, fk.column)
            invalid_values[f"unknown_{fk.column}"] = child_keys.join(
                parent_keys, fk.column, "left_anti"
            )
    invalid_values |= known or {}

    flagged = rows
    skew = SkewProfile(rows, *(values.columns for values in invalid_values.values()))
    for reason, values in invalid_values.items():
        flagged = flag_present(
            flagged, with_known_size(values), reason, skewed_like=skew
        )

    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in table.key))
    checks = {"null_key": has_null_key & F.lit("duplicate_key" in unique_keys)}
    checks |= {reason: F.col(reason) for reason in unique_keys}
    for domain in DOMAINS:
        if domain.table == name and domain.column in checked_columns:
            checks[f"bad_{domain.column}"] = is_disallowed(
                domain.column, domain.allowed
            )
    checks |= {
        reason: F.col(reason) for reason in invalid_values if reason not in unique_keys
    }
    # array_remove supports codegen, whereas array_compact would be interpreted for each row.
    reasons = F.array(
        *(F.when(failed, reason).otherwise("") for reason, failed in checks.items())
    )
    return flagged.select(*rows.columns, F.array_remove(reasons, "").alias("reasons"))


def count_references(db: Database, parent: str) -> DataFrame:
    """Count the foreign key references to ``parent`` per referenced id, as ``child_cnt``."""
    key = IDENTITY_COLUMNS[parent]
    foreign_keys = db.links(parent=parent)
    child_keys = [
        db[fk.table].select(F.col(fk.column).alias(key)) for fk in foreign_keys
    ]
    references = union_all(
        [create_empty_df(db.spark, f"{key} bigint"), *child_keys]
    ).dropna()
    return references.groupBy(key).agg(F.count("*").alias("child_cnt"))


def format_violations(table: str, rows: DataFrame) -> DataFrame:
    """Convert rows with a ``reasons`` column to the output schema of ``find_violations``."""
    row_json = F.to_json(F.struct(*rows.drop("reasons").columns))
    return rows.select(
        F.lit(table).alias("table_name"), row_json.alias("row"), "reasons"
    )


def _flag_duplicate_active_listings(db: Database, listings: DataFrame) -> DataFrame:
    duplicate_ids = (
        active_listings_by_home(db)
        .filter(F.col("active_cnt") > 1)
        .select("property_id")
    )
    reasons = F.when(
        F.col("crowded") & is_available(), F.array_append("reasons", SECOND_ACTIVE)
    )
    flagged = flag_present(listings, duplicate_ids, "crowded")
    return flagged.withColumn("reasons", reasons.otherwise(F.col("reasons"))).drop(
        "crowded"
    )


def _find_removed_referenced_keys(
    before: Database, after: Database, parent: str
) -> DataFrame:
    key = IDENTITY_COLUMNS[parent]
    removed_keys = before.ids(parent).join(after.ids(parent), key, "left_anti")
    still_referenced = removed_keys.join(
        count_references(after, parent), key, "left_semi"
    )
    return still_referenced.withColumn("reasons", F.array(F.lit(STILL_REFERENCED)))

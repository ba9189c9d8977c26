"""Delete rows and apply foreign key delete rules to their child rows.

Each foreign key specifies whether child rows are deleted (CASCADE) or detached (SET NULL). No
deleted child is itself a parent, so cascading one level is enough. The audit trail is never
modified.
"""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Edit
from hearthlake.functions.logic import or_zero
from hearthlake.operators.frames import is_broadcastable, union_all
from hearthlake.request_log import (
    ACCEPTED,
    DELETE_BUYER,
    DELETE_NEIGHBORHOOD,
    DELETE_PROPERTY,
    filter_by_kind,
)
from hearthlake.schema import CASCADE, IDENTITY_COLUMNS, ForeignKey
from hearthlake.sources.scratch import materialize


@request_handler(DELETE_PROPERTY)
def delete_properties(db: Database) -> Change:
    """Delete the requested homes with their history, and detach their sellers."""
    return _process_delete_requests(db, "homes", DELETE_PROPERTY)


@request_handler(DELETE_BUYER)
def delete_buyers(db: Database) -> Change:
    """Delete the requested buyers with their inspections, mortgages, sales and favorites."""
    return _process_delete_requests(db, "buyers", DELETE_BUYER)


@request_handler(DELETE_NEIGHBORHOOD)
def delete_neighborhoods(db: Database) -> Change:
    """Delete the requested neighborhoods with their schools, and detach homes and buyers."""
    return _process_delete_requests(db, "neighborhoods", DELETE_NEIGHBORHOOD)


def _process_delete_requests(db: Database, table: str, kind: str) -> Change:
    """Process delete requests. A request for a nonexistent id is accepted as a no-op."""
    change = delete_cascade(db, table, filter_by_kind(db["change_requests"], kind))
    return replace(
        change, decided=db.requests(kind).withColumn("outcome", F.lit(ACCEPTED))
    )


def delete_cascade(db: Database, table: str, keys: DataFrame) -> Change:
    """Delete the rows of a parent table whose id appears in ``keys``.

    Ids missing from the table are ignored, even if orphaned rows reference them. The outcomes
    count the child rows deleted or detached for each deleted row.
    """
    key = IDENTITY_COLUMNS[table]
    ids_to_delete = materialize(
        db.ids(table).join(keys.select(key).distinct(), key, "left_semi")
    )
    return Change(
        edited={
            table: [Edit(using=ids_to_delete)],
            **_build_child_edits(db, table, ids_to_delete),
        },
        counters=_get_id_high_water_marks(db, table),
        outcomes=_count_children(db, table, ids_to_delete),
        affected=ids_to_delete,
        screened=True,
    )


def delete_where(db: Database, table: str, condition: Column) -> Change:
    """Delete rows from any table where ``condition`` is true. Rows where it is null are kept."""
    deleted_rows = db[table].filter(condition)
    child_edits = {}
    if db.links(parent=table):
        ids_to_delete = materialize(
            deleted_rows.select(IDENTITY_COLUMNS[table]).distinct()
        )
        child_edits = _build_child_edits(db, table, ids_to_delete)
    return Change(
        edited={table: [Edit(condition)], **child_edits},
        counters=_get_id_high_water_marks(db, table),
        affected=deleted_rows,
        screened=True,
    )


def truncate_table(db: Database, table: str) -> Change:
    """Delete all rows from a table, preserving its schema and id sequence."""
    return replace(
        delete_where(db, table, F.lit(True)), replaced={table: db[table].limit(0)}
    )


def apply_delete_rule(
    rows: DataFrame, fk: ForeignKey, is_parent_deleted: Column
) -> DataFrame:
    """Apply a foreign key's ON DELETE rule to rows whose parent was deleted."""
    if fk.on_delete == CASCADE:
        return rows.filter(~is_parent_deleted)
    return rows.withColumn(fk.column, F.when(~is_parent_deleted, F.col(fk.column)))


def _build_child_edits(
    db: Database, table: str, ids_to_delete: DataFrame
) -> dict[str, list[Edit]]:
    """Build the child table edits for ``ids_to_delete``, which must be materialized and distinct."""
    edits = defaultdict(list)
    for fk in db.links(parent=table):
        assignments = {} if fk.on_delete == CASCADE else {fk.column: F.lit(None)}
        edits[fk.table].append(
            Edit(assignments=assignments, using=ids_to_delete.toDF(fk.column))
        )
    return edits


def _get_id_high_water_marks(db: Database, table: str) -> dict[str, int]:
    """Return the highest id of each table being deleted from, so that ids are never reused."""
    target_tables = [
        table,
        *(fk.table for fk in db.links(parent=table) if fk.on_delete == CASCADE),
    ]
    identity_tables = [name for name in target_tables if name in IDENTITY_COLUMNS]
    return db.last_ids(*identity_tables) if identity_tables else {}


def _count_children(db: Database, table: str, ids_to_delete: DataFrame) -> DataFrame:
    key = IDENTITY_COLUMNS[table]
    foreign_keys = sorted(
        db.links(parent=table), key=lambda fk: fk.on_delete != CASCADE
    )
    if not foreign_keys:
        return ids_to_delete
    labels = [_count_column_name(fk) for fk in foreign_keys]
    references = union_all(
        db[fk.table].select(F.col(fk.column).alias(key), F.lit(label).alias("label"))
        for fk, label in zip(foreign_keys, labels)
    )
    if is_broadcastable(ids_to_delete):
        references = references.join(F.broadcast(ids_to_delete), key, "left_semi")
    counts = references.groupBy(key).agg(
        *(F.count_if(F.col("label") == label).alias(label) for label in labels)
    )
    return ids_to_delete.join(counts, key, "left").select(key, *map(or_zero, labels))


def _count_column_name(fk: ForeignKey) -> str:
    prefix = "sales" if fk.table == "sale_transactions" else fk.table
    return f"{prefix}_{'deleted' if fk.on_delete == CASCADE else 'detached'}"

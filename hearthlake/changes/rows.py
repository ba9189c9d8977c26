"""Generic table operations: insert, update, add a column, and apply a change with validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.audit import log_sales
from hearthlake.database import Change, Database, Edit
from hearthlake.errors import DataError, require_empty
from hearthlake.functions.clock import EXPORT_DATE, start_of_day
from hearthlake.operators.frames import (
    conform_to_schema,
    get_schema_ddl,
    create_literal_df,
)
from hearthlake.operators.ordering import number_rows
from hearthlake.quality.screening import (
    REJECTED_ROWS,
    format_violations,
    find_violations,
)
from hearthlake.schema import IDENTITY_COLUMNS, SET_NULL, ForeignKey
from hearthlake.sources.scratch import materialize


def assign_ids(
    rows: DataFrame, id_column: str, start: int, order_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``id_column`` with consecutive ids from ``start``, in deterministic order."""
    is_missing_id = F.col(id_column).isNull()
    sort_order = [F.asc_nulls_last(column) for column in order_by]
    return rows.filter(~is_missing_id).unionByName(
        number_rows(rows.filter(is_missing_id), sort_order, id_column, start)
    )


def assign_missing_ids(
    db: Database,
    table: str = "sellers",
    order_by: Sequence[str] = ("property_id", "email", "name"),
) -> Change:
    """Drop exact duplicates from a manually maintained table and generate any missing ids.

    The outcomes are the newly assigned ids.
    """
    id_column = IDENTITY_COLUMNS[table]
    last_id = db.last_id(table)
    rows_with_ids = assign_ids(db[table].distinct(), id_column, last_id + 1, order_by)
    new_ids = rows_with_ids.filter(F.col(id_column) > last_id).select(id_column)
    return Change(
        replaced={table: rows_with_ids},
        counters={table: last_id + new_ids.count()},
        outcomes=new_ids,
        screened=True,
    )


def insert_rows(
    db: Database, table: str, rows: Sequence[Mapping], logged_at: datetime | None = None
) -> Change:
    """Insert a small number of rows given as column-to-value mappings."""
    _require_columns(db, table, [column for row in rows for column in row])
    return insert_select(
        db,
        table,
        create_literal_df(db.spark, rows, get_schema_ddl(db[table])),
        logged_at,
    )


def insert_select(
    db: Database, table: str, rows: DataFrame, logged_at: datetime | None = None
) -> Change:
    """Insert a DataFrame, null-filling missing columns, generating missing ids and auditing sales.

    Args:
        logged_at: Timestamp for the audit rows. Defaults to the start of the export date.
    """
    return insert_prepared_rows(
        db, table, fill_missing_columns_and_ids(db, table, rows), logged_at
    )


def fill_missing_columns_and_ids(
    db: Database, table: str, rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Conform rows to the table schema, keeping ``extra_columns``, and generate missing ids."""
    _require_columns(
        db, table, [column for column in rows.columns if column not in extra_columns]
    )
    table_types = dict(db[table].dtypes)
    input_types = dict(rows.dtypes)
    rows = conform_to_schema(
        rows,
        table_types
        | {
            name: input_types[name] for name in extra_columns if name not in table_types
        },
    )
    if table not in IDENTITY_COLUMNS:
        return rows
    last_id = db.apply(Change(inserted={table: rows.select(*table_types)})).last_id(
        table
    )
    return assign_ids(
        rows, IDENTITY_COLUMNS[table], last_id + 1, [*extra_columns, *table_types]
    )


def insert_prepared_rows(
    db: Database, table: str, rows: DataFrame, logged_at: datetime | None = None
) -> Change:
    """Insert rows that already have all columns and ids, auditing sales as in ``insert_select``."""
    inserted = {table: rows}
    if table == "sale_transactions":
        audit_timestamp = F.lit(logged_at) if logged_at else start_of_day(EXPORT_DATE)
        inserted |= log_sales(db, rows, audit_timestamp).inserted
    return Change(inserted=inserted, affected=rows)


def update_where(
    db: Database, table: str, condition: Column, assignments: Mapping[str, Column]
) -> Change:
    """Update rows matching ``condition``, evaluating all assignments against the original row."""
    if not assignments:
        raise ValueError("An update must set at least one column")
    _require_columns(db, table, list(assignments))
    table_types = dict(db[table].dtypes)
    edit = Edit(
        condition,
        {name: value.cast(table_types[name]) for name, value in assignments.items()},
    )
    return Change(edited={table: [edit]}, affected=edit.touched(db[table]))


def add_column(
    db: Database,
    table: str,
    column: str,
    data_type: str,
    parent: str | None = None,
    on_delete: str = SET_NULL,
) -> Change:
    """Add a null-filled column, optionally as a foreign key to ``parent``."""
    if column in db[table].columns:
        raise ValueError(f"{table} already has a column {column}")
    if parent and on_delete != SET_NULL and db.links(parent=table):
        raise ValueError(
            f"Deletes cannot cascade into {table}, because it has children of its own"
        )
    return Change(
        replaced={table: db[table].withColumn(column, F.lit(None).cast(data_type))},
        foreign_keys=[ForeignKey(table, column, parent, on_delete)] if parent else [],
        screened=True,
    )


def _require_columns(db: Database, table: str, columns: Sequence[str]) -> None:
    if unknown := sorted(set(columns) - set(db[table].columns)):
        raise ValueError(f"{table} has no column {', '.join(unknown)}")


@dataclass(frozen=True)
class ValidatedChangeResult:
    """The resulting database, plus any rejected rows and requests with their ``reasons``."""

    db: Database
    errors: DataFrame


def apply_with_validation(
    db: Database, change: Change, on_error: str = "raise"
) -> ValidatedChangeResult:
    """Apply a change only if every row it writes is valid. Other rows are not revalidated.

    Args:
        on_error: With ``raise``, an invalid row or a rejected request raises ``DataError``. With
            ``reject``, an invalid row aborts the whole change, a rejected request is skipped, and
            both are returned as errors, along with any rows rejected by ``insert_each``.
    """
    if on_error not in ("raise", "reject"):
        raise ValueError(f"on_error must be 'raise' or 'reject', not {on_error!r}")
    violations = materialize(find_violations(db, change))
    errors = violations
    if change.rejected is not None:
        rejected_requests = change.rejected.withColumn(
            "reasons", F.array("reason")
        ).drop("reason")
        errors = errors.unionByName(
            format_violations("change_requests", rejected_requests)
        )
    if REJECTED_ROWS in change.inserted:
        errors = errors.unionByName(change.inserted[REJECTED_ROWS].drop("step"))
    if on_error == "raise":
        require_empty(errors, "The change was not applied", DataError)
    return ValidatedChangeResult(
        db.apply(change) if violations.isEmpty() else db, errors
    )

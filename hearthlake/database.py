"""Core types shared by jobs: a database snapshot and the changes that can be applied to it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.logic import is_true
from hearthlake.operators.frames import conform_to_schema, create_empty_df, union_all
from hearthlake.request_log import deduplicate_requests
from hearthlake.schema import (
    AUDIT,
    BASE_TABLES,
    FOREIGN_KEYS,
    IDENTITY_COLUMNS,
    REJECTED,
    REQUEST_LOG,
    TABLES,
    ForeignKey,
)

DELETED = "_deleted"


@dataclass(frozen=True)
class Edit:
    """A row-level update or delete, evaluated independently for each row.

    It can therefore be applied file by file, without rewriting files that have no matching rows.

    Attributes:
        where: Predicate selecting the rows to change. Defaults to all rows.
        assignments: New column values, all computed from the old row. If empty, rows are deleted.
        using: Source rows joined on all shared columns, with at most one match per target row.
            Only matched rows change, and ``where`` and ``assignments`` may use source columns.
            Materialize the source first so Spark knows its size and can handle skewed join keys.
    """

    where: Column = field(default_factory=lambda: F.lit(True))
    assignments: Mapping[str, Column] = field(default_factory=dict)
    using: DataFrame | None = None

    def touched(self, table: DataFrame) -> DataFrame:
        """Return the affected rows, with their new values if this is an update."""
        matched_df = self._joined(table, "inner").filter(self._touches)
        return matched_df.withColumns(dict(self.assignments)).select(*table.columns)

    def applied_to(self, table: DataFrame) -> DataFrame:
        updates = {
            column: F.when(self._touches, value).otherwise(F.col(column))
            for column, value in self.assignments.items()
        }
        joined = self._joined(table, "left")
        result = (
            joined.withColumns(updates)
            if updates
            else joined.filter(~is_true(self._touches))
        )
        return result.select(*table.columns)

    @property
    def _touches(self) -> Column:
        return self.where if self.using is None else self.where & F.col("_partner")

    def _joined(self, table: DataFrame, how: str) -> DataFrame:
        if self.using is None:
            return table
        join_keys = [column for column in self.using.columns if column in table.columns]
        return table.join(
            self.using.withColumn("_partner", F.lit(True)), join_keys, how
        )


@dataclass(frozen=True)
class Upsert:
    """Rows to insert or replace by key. Keys must be unique and non-null.

    If a row's optional ``_deleted`` column is true, its key is deleted from the target instead.
    """

    rows: DataFrame
    key: Sequence[str]

    @property
    def flagged_rows(self) -> DataFrame:
        if DELETED in self.rows.columns:
            return self.rows
        return self.rows.withColumn(DELETED, F.lit(False))

    @property
    def live_rows(self) -> DataFrame:
        return self.flagged_rows.filter(~F.col(DELETED)).drop(DELETED)

    def touched(self, table: DataFrame) -> DataFrame:
        """Return the existing rows that this upsert replaces or deletes."""
        return table.join(self.rows.select(*self.key), list(self.key), "left_semi")

    def applied_to(self, table: DataFrame) -> DataFrame:
        unmatched_df = table.join(
            self.rows.select(*self.key), list(self.key), "left_anti"
        )
        return unmatched_df.select(*table.columns).unionByName(self.live_rows)


@dataclass(frozen=True)
class Layout:
    """A table's storage layout, preserved by subsequent writes.

    Attributes:
        partition_by: Partition column. Date columns are partitioned by month.
        statistics: Whether to publish column statistics with the data.
    """

    partition_by: str | None = None
    statistics: bool = False


class ColumnRange(NamedTuple):
    """An inclusive range of column values. A ``high`` of None means no upper bound."""

    column: str
    low: object
    high: object

    def holds(
        self, value: Column, transform: Callable[[object], Column] = F.lit
    ) -> Column:
        """Return whether ``value`` is in range after applying ``transform`` to the bounds."""
        if self.high is None:
            return value >= transform(self.low)
        if self.high == self.low:
            return value == transform(self.low)
        return value.between(transform(self.low), transform(self.high))


@dataclass(frozen=True)
class Change:
    """The writes and results of one operation, applied atomically.

    Writes to the same table are applied in this order: replace, edit, upsert, insert.

    Attributes:
        inserted: New rows per table.
        edited: Ordered updates and deletes per table.
        upserted: Rows to upsert or delete by key, per table.
        replaced: Full replacement data per table.
        layouts: New storage layouts for any of the replaced tables.
        counters: ID high-water mark per table. IDs up to it are never reused, even after a delete.
        foreign_keys: Foreign keys that the change declares.
        outcomes: The operation's results, usually one row per request.
        rejected: Requests that had no effect, each with a ``reason``.
        decided: Processed requests: ``request_seq``, ``kind``, ``outcome`` and optional ``new_id``.
        affected: Rows affected by a plain insert, update or delete.
        screened: Whether the operation has already filtered out all constraint violations, as
            request-processing operations do. Other changes are validated when published.
    """

    inserted: Mapping[str, DataFrame] = field(default_factory=dict)
    edited: Mapping[str, Sequence[Edit]] = field(default_factory=dict)
    upserted: Mapping[str, Upsert] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    layouts: Mapping[str, Layout] = field(default_factory=dict)
    counters: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()
    outcomes: DataFrame | None = None
    rejected: DataFrame | None = None
    decided: DataFrame | None = None
    affected: DataFrame | None = None
    screened: bool = False

    @property
    def tables(self) -> list[str]:
        """The names of the tables that this change writes to."""
        log_tables = [] if self.rejected is None else [REJECTED.name]
        table_names = [
            *self.replaced,
            *self.edited,
            *self.upserted,
            *self.inserted,
            *log_tables,
        ]
        return list(dict.fromkeys(table_names))

    @property
    def needs_check(self) -> bool:
        is_unvalidated = not self.screened and self.decided is None
        return is_unvalidated and any(name in BASE_TABLES for name in self.tables)

    @cached_property
    def appended(self) -> dict[str, DataFrame]:
        """The rows to append per table, including those for the rejected requests table."""
        if self.rejected is None:
            return dict(self.inserted)
        return {
            **self.inserted,
            REJECTED.name: conform_to_schema(self.rejected, REJECTED.types),
        }


def apply_edits(table: DataFrame, edits: Sequence[Edit | Upsert]) -> DataFrame:
    for edit in edits:
        table = edit.applied_to(table)
    return table


@dataclass(frozen=True)
class Database:
    """An immutable set of named tables; ``db["homes"]`` is a DataFrame.

    A table may be given as a lazy loader function, so that a job lists only the files it reads.
    When passed a ``ColumnRange``, the loader may skip rows outside that range.

    Attributes:
        colocated: Per key column, shards holding copies of some tables, partitioned so that
            all rows with the same key are colocated.
    """

    spark: SparkSession
    tables: Mapping[str, DataFrame | Callable[..., DataFrame]]
    counters: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
    colocated: Mapping[str, Sequence["Database"]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        return table if isinstance(table, DataFrame) else table()

    def between(
        self, name: str, column: str, low: object, high: object = None
    ) -> DataFrame:
        """Return rows with ``column`` in ``[low, high]``, using partition pruning."""
        table = self.tables[name]
        column_range = ColumnRange(column, low, high)
        df = table if isinstance(table, DataFrame) else table(column_range)
        return df.filter(column_range.holds(F.col(column)))

    def per_key(
        self, key: str, compute: Callable[["Database"], DataFrame]
    ) -> DataFrame:
        """Run a computation that groups and joins only by ``key``, on colocated shards if any."""
        return union_all(map(compute, self.colocated.get(key, [self])))

    def with_tables(self, **tables: DataFrame) -> "Database":
        return replace(self, tables={**self.tables, **tables}, colocated={})

    def narrowed(self, column: str, value: object, *names: str) -> "Database":
        """Filter the named tables by a column value or list of values. None applies no filter."""
        if value is None:
            return self
        values = value if isinstance(value, list) else [value]
        return self.with_tables(
            **{n: self[n].filter(F.col(column).isin(values)) for n in names}
        )

    def with_base_counters_reset(self) -> "Database":
        """Return a copy in which each base table's IDs resume from its current maximum."""
        retained = {
            name: last
            for name, last in self.counters.items()
            if name not in BASE_TABLES
        }
        return replace(self, counters=retained)

    def requests(self, *kinds: str) -> DataFrame:
        """Return the deduplicated requests of the given kinds from the request log."""
        return deduplicate_requests(self[REQUEST_LOG.name], *kinds)

    def ids(self, name: str, alias: str | None = None) -> DataFrame:
        """Select a table's ID column, optionally aliased to match a child table's foreign key."""
        column = IDENTITY_COLUMNS[name]
        return self[name].select(F.col(column).alias(alias or column))

    def links(
        self, *, table: str | None = None, parent: str | None = None
    ) -> list[ForeignKey]:
        """Return foreign keys whose column exists, filtered by ``table`` and ``parent`` if set."""
        return [
            foreign_key
            for foreign_key in dict.fromkeys(self.foreign_keys)
            if table in (None, foreign_key.table)
            and parent in (None, foreign_key.parent)
            and foreign_key.column in self[foreign_key.table].columns
        ]

    def last_ids(self, *names: str) -> dict[str, int]:
        """Return each table's ID high-water mark, or 0 if it has never had an ID.

        Only IDs above a table's counter are queried, so Parquet statistics can skip older files.
        """

        def get_new_ids(name: str) -> DataFrame:
            ids = self.ids(name, "id").dropna().withColumn("name", F.lit(name))
            return (
                ids.filter(F.col("id") > self.counters[name])
                if name in self.counters
                else ids
            )

        max_ids = (
            union_all(map(get_new_ids, names))
            .groupBy("name")
            .agg(F.max("id"))
            .collect()
        )
        return {name: self.counters.get(name, 0) for name in names} | dict(max_ids)

    def last_id(self, name: str) -> int:
        return self.last_ids(name)[name]

    def apply(self, change: Change) -> "Database":
        """Return a new database with ``change`` applied, without writing to storage."""
        db = self.with_tables(**change.replaced)
        for name, edits in change.edited.items():
            db = db.with_tables(**{name: apply_edits(db[name], edits)})
        for name, upsert in change.upserted.items():
            df = upsert.applied_to(db[name]) if name in db else upsert.live_rows
            db = db.with_tables(**{name: df})
        for name, df in change.appended.items():
            db = db.with_tables(
                **{name: db[name].unionByName(df) if name in db else df}
            )
        return Database(
            self.spark,
            db.tables,
            {**self.counters, **change.counters},
            (*self.foreign_keys, *change.foreign_keys),
        )


def create_tables(spark: SparkSession, previous: Database | None = None) -> Database:
    """Create a database of empty tables, preserving the audit trail of ``previous`` if given."""
    db = Database(
        spark,
        {name: create_empty_df(spark, table.ddl) for name, table in TABLES.items()},
    )
    if previous is None:
        return db
    counters = previous.with_base_counters_reset().counters
    return db.apply(
        Change(replaced={AUDIT.name: previous[AUDIT.name]}, counters=counters)
    )

"""Load the database from CSV exports."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Change, Database, create_tables
from hearthlake.errors import DataError, require_empty
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import is_broadcastable, create_literal_df, union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.quality.screening import with_violations
from hearthlake.schema import (
    BASE_TABLES,
    HOME_RECORD,
    IDENTITY_COLUMNS,
    ForeignKey,
    Table,
)
from hearthlake.sources.csv_files import MALFORMED_RECORD, read_csv, write_csv
from hearthlake.sources.filesystem import OwnedFolder, require_disjoint_paths
from hearthlake.sources.scratch import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from hearthlake.sources.warehouse import Warehouse, open_database

CSV_TABLES = BASE_TABLES | {HOME_RECORD.name: HOME_RECORD}

_SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, "
    "null_cells bigint, text_chars bigint, next_id bigint"
)


@dataclass(frozen=True)
class _ParsedFile:
    """The deduplicated records of one file and the row counts observed while materializing them."""

    path: str
    parsed: DataFrame
    malformed: DataFrame
    rows_read: int
    distinct_rows: int


@dataclass(frozen=True)
class _LoadResult:
    rows: DataFrame
    quarantined: DataFrame
    summary: dict


def load_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build a validated database from unvalidated tables by exporting to CSV and reloading."""
    staging_dir = OwnedFolder(spark, get_shared_folder(spark), "csv-dump")
    try:
        export_csv(open_database(spark, data_dir), staging_dir.path)
        root = resolve_output_folder(spark, out_dir, "database")
        require_disjoint_paths(spark, root, data_dir)
        return load_csv(spark, staging_dir.path, root, strict)
    finally:
        staging_dir.remove()


def export_csv(db: Database, csv_dir: str) -> None:
    """Export the base tables to a new directory in the layout that ``load_csv`` expects."""
    write_tasks = {
        name: partial(
            write_csv, db[name].select(*table.columns), f"{csv_dir}/{name}.csv"
        )
        for name, table in CSV_TABLES.items()
    }
    run_concurrently(db.spark, write_tasks)


def load_csv(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    strict: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite the base tables of the warehouse at ``out_dir`` from ``<table>.csv`` files.

    Exact duplicates are removed. Rows that are malformed, fail validation or reference a parent
    that was not loaded go to ``quarantined_<table>`` with their reasons. The id counters are set to
    the maximum loaded ids, and any existing audit trail is preserved. Returns a summary per table.

    Args:
        strict: Raise ``DataError`` on the first file with an invalid row and publish nothing.
        multiline: Whether quoted fields may contain line breaks. Large files load faster if false.
    """
    require_disjoint_paths(spark, out_dir, csv_dir)
    warehouse = Warehouse(spark, out_dir)
    step = f"load-{len(warehouse.steps) + 1}"
    return warehouse.run(
        step, _load, csv_dir=csv_dir, strict=strict, multiline=multiline
    ).outcomes


def _load(previous: Database, csv_dir: str, strict: bool, multiline: bool) -> Change:
    """Load the tables in topologically ordered batches, so parents load before their children."""
    db, results = create_tables(previous.spark), {}
    sorter = TopologicalSorter(
        {n: [fk.parent for fk in db.links(table=n)] for n in CSV_TABLES}
    )
    sorter.prepare()
    while batch := sorter.get_ready():
        read_tasks = {
            name: partial(_read_file, db.spark, CSV_TABLES[name], csv_dir, multiline)
            for name in batch
        }
        files = run_concurrently(db.spark, read_tasks)
        db = db.with_tables(**{name: file.parsed for name, file in files.items()})
        orphans = _find_orphan_references(db, batch)
        load_tasks = {
            name: partial(
                _load_table, db, CSV_TABLES[name], files[name], orphans[name], strict
            )
            for name in batch
        }
        results |= run_concurrently(db.spark, load_tasks)
        db = db.with_tables(**{name: results[name].rows for name in batch})
        sorter.done(*batch)
    return Change(
        replaced={name: result.rows for name, result in results.items()}
        | {
            f"quarantined_{name}": result.quarantined
            for name, result in results.items()
        },
        counters={
            name: result.summary["next_id"] - 1
            for name, result in results.items()
            if name in IDENTITY_COLUMNS
        },
        outcomes=create_literal_df(
            db.spark, [result.summary for result in results.values()], _SUMMARY_SCHEMA
        ),
        screened=True,
    )


def _read_file(
    spark: SparkSession, table: Table, csv_dir: str, multiline: bool
) -> _ParsedFile:
    path = f"{csv_dir}/{table.name}.csv"
    has_text = "string" in table.types.values()
    records = read_csv(
        spark, path, table.ddl, strict=False, multiline=multiline and has_text
    )
    counts = records.groupBy(*records.columns).count()
    metrics = Observation()
    counts = counts.observe(
        metrics, F.sum("count").alias("read"), F.count("*").alias("distinct")
    )
    deduped = materialize(counts.drop("count"))

    is_parsed = F.col(MALFORMED_RECORD).isNull()
    parsed = deduped.filter(is_parsed).select(*table.columns)
    malformed = deduped.filter(~is_parsed)
    return _ParsedFile(
        path, parsed, malformed, metrics.get["read"] or 0, metrics.get["distinct"]
    )


def _find_orphan_references(
    db: Database, table_names: Sequence[str]
) -> dict[str, dict[str, DataFrame]]:
    """Return orphan ids by table and reason, for parents referenced by multiple foreign keys."""
    foreign_keys = [fk for name in table_names for fk in db.links(table=name)]
    tasks = {
        parent: partial(
            _find_orphan_ids,
            db,
            parent,
            [fk for fk in foreign_keys if fk.parent == parent],
        )
        for parent, fk_count in Counter(fk.parent for fk in foreign_keys).items()
        if fk_count > 1
    }
    orphans = {name: {} for name in table_names}
    for ids_by_fk in run_concurrently(db.spark, tasks).values():
        for fk, ids in ids_by_fk.items():
            orphans[fk.table][f"unknown_{fk.column}"] = ids
    return orphans


def _find_orphan_ids(
    db: Database, parent: str, links: Sequence[ForeignKey]
) -> dict[ForeignKey, DataFrame]:
    """Return each foreign key's ids missing from ``parent``, which is scanned and shuffled once."""
    sources = [db[fk.table].select(F.col(fk.column).alias("id")) for fk in links]
    sources.append(db.ids(parent, "id"))
    tagged_ids = union_all(
        ids.withColumn("source", F.lit(1 << i)) for i, ids in enumerate(sources)
    )
    bitmasks = (
        tagged_ids.dropna().groupBy("id").agg(F.bit_or("source").alias("sources"))
    )

    def is_in_source(index: int) -> Column:
        return F.bit_get("sources", F.lit(index)) == 1

    orphans = materialize(bitmasks.filter(~is_in_source(len(links))))
    ids_by_fk = {}
    for index, fk in enumerate(links):
        ids = orphans.filter(is_in_source(index)).select(F.col("id").alias(fk.column))
        # Materialized separately, one key's ids may be broadcastable even if the full set is not.
        ids_by_fk[fk] = ids if is_broadcastable(orphans) else materialize(ids)
    return ids_by_fk


def _load_table(
    db: Database,
    table: Table,
    file: _ParsedFile,
    known: Mapping[str, DataFrame],
    strict: bool,
) -> _LoadResult:
    if table.key == table.columns:
        # Deduplicated rows cannot have duplicate keys when the key covers every column.
        known = {**known, "duplicate_key": file.parsed.limit(0)}
    checked = with_violations(db, table.name, file.parsed, known=known)
    observation = Observation()
    invalid = checked.observe(observation, *_load_metric_columns(table)).filter(
        F.size("reasons") > 0
    )
    malformed = file.malformed.withColumn("reasons", F.lit(["malformed"]))
    quarantined = materialize(union_all([invalid, malformed]))
    if strict:
        require_empty(quarantined, f"{file.path} has bad rows", DataError)

    # All rows with a duplicate key are quarantined, so an anti join on the key leaves valid rows.
    invalid_keys = (
        quarantined.filter(F.isnull(MALFORMED_RECORD)).select(*table.key).distinct()
    )
    keyed = file.parsed.dropna(subset=table.key)
    metrics = observation.get
    valid = join_to_one(
        keyed, invalid_keys, table.key, "left_anti", unique=not metrics["shared_keys"]
    )
    return _LoadResult(valid, quarantined, _summarize(table, file, metrics))


def _load_metric_columns(table: Table) -> list[Column]:
    """Return the aggregates to observe during validation. Rows with no violations are loaded."""
    string_cols = [
        name for name, data_type in table.types.items() if data_type == "string"
    ]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
    char_count_sql = (
        " + ".join(f"coalesce(length({name}), 0)" for name in string_cols) or "0"
    )
    is_loaded = F.size("reasons") == 0
    return [
        F.count_if(is_loaded).alias("rows_loaded"),
        F.sum(F.when(is_loaded, F.expr(null_count_sql))).alias("null_cells"),
        F.sum(F.when(is_loaded, F.expr(char_count_sql))).alias("text_chars"),
        F.max(F.when(is_loaded, F.col(table.key[0]))).alias("largest_id"),
        F.count_if(F.array_contains("reasons", "duplicate_key")).alias("shared_keys"),
    ]


def _summarize(
    table: Table, file: _ParsedFile, metrics: Mapping[str, int | None]
) -> dict:
    return {
        "table_name": table.name,
        "rows_read": file.rows_read,
        "rows_loaded": metrics["rows_loaded"],
        "rows_quarantined": file.distinct_rows - metrics["rows_loaded"],
        "null_cells": metrics["null_cells"] or 0,
        "text_chars": metrics["text_chars"] or 0,
        "next_id": (
            (metrics["largest_id"] or 0) + 1 if table.name in IDENTITY_COLUMNS else None
        ),
    }

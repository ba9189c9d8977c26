"""Read table snapshots and commit multi-table changes atomically.

Each step writes its data to a new folder and then commits a small manifest. Readers only see files
referenced by a manifest, so an interrupted step has no effect. Files are never overwritten::

    <root>/_commits/00000001-record_sales.json
    <root>/data/00000001-record_sales-<attempt>/<table>/part-*.parquet
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthlake.database import Change, Database
from hearthlake.errors import DataError, require_empty
from hearthlake.operators.concurrency import run_concurrently
from hearthlake.operators.frames import get_schema_ddl
from hearthlake.quality.screening import find_violations
from hearthlake.schema import AUDIT, DECISIONS, REJECTED, REQUEST_LOG, TABLES
from hearthlake.sources import filesystem
from hearthlake.sources.manifest import Manifest, Part, StoredTable
from hearthlake.sources.scratch import scratch_scope, write_unmarked
from hearthlake.sources.table_writer import TableWriter

logger = logging.getLogger(__name__)

# Compaction threshold: above this many parts, the smaller half is merged into one.
MAX_PARTS = 64


def open_database(
    spark: SparkSession, folder: str, step: str | None = None
) -> Database:
    """Open a folder of ``<table>.parquet``, or a warehouse as of ``step`` (default: latest)."""
    return read_manifest(spark, folder, step).database(spark)


def read_manifest(
    spark: SparkSession, folder: str, step: str | None = None
) -> Manifest:
    """Return the manifest for the tables in ``folder`` as of ``step`` (default: latest)."""
    if step is None:
        return _build_manifest_from_folder(spark, folder)
    if step not in (commits := _list_commits(spark, folder)):
        raise ValueError(f"{folder} has no step {step}, only {list(commits)}")
    return Manifest.from_json(filesystem.read_text(spark, commits[step]))


@dataclass(frozen=True)
class Published:
    """The result of a committed step, read back from storage."""

    db: Database
    stored: Mapping[str, StoredTable]
    outcomes: DataFrame | None
    rows_affected: int | None


class Warehouse:
    """A single-writer table store that commits each named step exactly once.

    Args:
        root: The output folder. If it already has commits, processing resumes after the latest.
        source: The folder with the initial tables. If omitted, tables start empty.
            It is never modified and must remain available, because unchanged data is not copied.
        request_log: A Parquet request log to use instead of the one in ``source``.
        max_patches: Maximum number of upserts stored as patches before a table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        *,
        request_log: str | None = None,
        max_patches: int = 0,
    ):
        input_paths = {"source": source, "request_log": request_log}
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._inputs = {
            name: filesystem.qualify_path(spark, path)
            for name, path in input_paths.items()
            if path
        }
        filesystem.require_disjoint_paths(spark, self.root, *self._inputs.values())
        self._max_patches = max_patches
        self._commits = _list_commits(spark, self.root)
        self._manifest = self._opening_manifest()

    @property
    def steps(self) -> list[str]:
        """The names of the committed steps, oldest first."""
        return list(self._commits)

    def database(self) -> Database:
        """Return the latest snapshot of the tables."""
        return self._manifest.database(self.spark)

    def starting_point(self) -> Database:
        """Return the initial snapshot of the tables, before the first step."""
        return self._first_manifest().database(self.spark)

    def source_table(self, name: str) -> StoredTable:
        """Return a table's storage metadata from the initial snapshot."""
        return self._first_manifest().tables[name]

    def run(self, step: str, plan: Callable[..., Change], **options) -> Published:
        """Commit ``plan(db, **options)`` as ``step``, or return its result if already committed.

        Raises:
            DataError: A row to be written violates a constraint. Nothing is committed.
            ValueError: The step was already committed with different inputs or options.
        """
        arguments = self._inputs | {
            name: repr(value) for name, value in options.items()
        }
        if step not in self._commits:
            with scratch_scope():
                db = self.database()
                change = plan(db, **options)
                if change.needs_check:
                    require_empty(
                        find_violations(db, change), f"{step} breaks a rule", DataError
                    )
                self._commit(step, change, arguments)
        manifest = self._step(step)
        if manifest.arguments != arguments:
            raise ValueError(
                f"{self.root} already holds the step {step} for {manifest.arguments}; "
                f"use a new output folder for {arguments}"
            )
        return self._published(manifest)

    def serve(self, handler: Callable[..., Change], **options) -> Published:
        """Run a ``request_handler`` and commit its changes as a new step.

        If it has run before and no requests are pending, return its latest step instead.
        """
        previous_steps = self._steps_named(handler.__name__)
        if previous_steps and handler.pending(self.database()).isEmpty():
            return self._published(self._step(previous_steps[-1]))
        return self.run(self.next_step(handler.__name__), handler, **options)

    def next_step(self, name: str) -> str:
        """Return the next step name: ``name`` on the first run, then ``name-2`` and so on."""
        previous_steps = self._steps_named(name)
        return f"{name}-{len(previous_steps) + 1}" if previous_steps else name

    def _steps_named(self, name: str) -> list[str]:
        return [step for step in self._commits if step.partition("-")[0] == name]

    def _published(self, manifest: Manifest) -> Published:
        outcomes_df = manifest.outcomes and manifest.outcomes.read(self.spark)
        db = manifest.database(self.spark)
        return Published(db, manifest.tables, outcomes_df, manifest.rows_affected)

    def _first_manifest(self) -> Manifest:
        if "source" in self._inputs:
            return _build_manifest_from_folder(self.spark, self._inputs["source"])
        return Manifest(
            {name: StoredTable(table.ddl) for name, table in TABLES.items()}
        )

    def _opening_manifest(self) -> Manifest:
        source = self._inputs.get("source")
        steps = self.steps
        if source and steps and self._step(steps[0]).arguments.get("source") != source:
            raise ValueError(
                f"{self.root} was not started from {source}; use a new output folder"
            )
        manifest = self._step(steps[-1]) if steps else self._first_manifest()
        if "request_log" not in self._inputs:
            return manifest
        log_table = StoredTable(REQUEST_LOG.ddl, [Part(self._inputs["request_log"])])
        return replace(
            manifest, tables={**manifest.tables, REQUEST_LOG.name: log_table}
        )

    def _step(self, step: str) -> Manifest:
        return Manifest.from_json(filesystem.read_text(self.spark, self._commits[step]))

    def _commit(self, step: str, change: Change, arguments: dict[str, str]) -> None:
        commit_name = f"{len(self._commits) + 1:08d}-{step}"
        folder = f"{self.root}/data/{commit_name}-{uuid4().hex[:12]}"
        actions = {
            name: partial(self._write, name, change, f"{folder}/{name}")
            for name in change.tables
        }
        if change.outcomes is not None:
            actions["_outcomes"] = partial(
                _write_outcomes, change.outcomes, f"{folder}/outcomes"
            )
        if change.affected is not None:
            actions["_affected"] = change.affected.count

        results = run_concurrently(self.spark, actions)
        outcomes = results.pop("_outcomes", None)
        rows_affected = results.pop("_affected", None)
        manifest = Manifest(
            tables={**self._manifest.tables, **results},
            counters={**self._manifest.counters, **change.counters},
            foreign_keys=[*self._manifest.foreign_keys, *change.foreign_keys],
            arguments=arguments,
            outcomes=outcomes,
            rows_affected=rows_affected,
        )
        path = f"{self.root}/_commits/{commit_name}.json"
        filesystem.publish_text(self.spark, path, manifest.to_json())
        self._commits[step], self._manifest = path, manifest
        logger.info("%s: published %s in %s", step, ", ".join(results), self.root)
        if rows_affected is not None:
            logger.info("%s: %d rows affected", step, rows_affected)

    def _write(self, name: str, change: Change, path: str) -> StoredTable:
        """Apply ``change`` to the table ``name`` and return its updated metadata."""
        writer = TableWriter(self.spark, path, self._manifest.tables.get(name))
        if name in change.replaced:
            writer.replace(change.replaced[name], change.layouts.get(name))
        if name in change.edited:
            writer.rewrite(change.edited[name])
        if name in change.upserted:
            writer.upsert(change.upserted[name], self._max_patches)
        if name in change.appended:
            writer.append(change.appended[name])
        return writer.finish(MAX_PARTS)


def _write_outcomes(rows: DataFrame, path: str) -> StoredTable:
    write_unmarked(rows, path)
    return StoredTable(get_schema_ddl(rows), [Part(path)])


def _list_commits(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each committed step to its manifest path, oldest first."""
    return {
        name.removesuffix(".json").partition("-")[2]: f"{root}/_commits/{name}"
        for name in filesystem.list_names(spark, f"{root}/_commits")
        if name.endswith(".json")
    }


def _build_manifest_from_folder(spark: SparkSession, folder: str) -> Manifest:
    if commits := _list_commits(spark, folder):
        return Manifest.from_json(filesystem.read_text(spark, [*commits.values()][-1]))
    tables = {}
    for name, table in TABLES.items():
        path = f"{folder}/{name}.parquet"
        starts_empty = table in (AUDIT, REJECTED, DECISIONS) and not filesystem.exists(
            spark, path
        )
        tables[name] = StoredTable(table.ddl, [] if starts_empty else [Part(path)])
    return Manifest(tables)

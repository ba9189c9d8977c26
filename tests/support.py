"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import hearthlake
from hearthlake.jobs.catalog import JOBS
from hearthlake.operators.frames import create_literal_df
from hearthlake.schema import BASE_TABLES, TABLES
from hearthlake.sources import filesystem

INPUT_TABLES = [*BASE_TABLES, "change_requests"]
SQL_FILES = {
    file.stem: file
    for file in sorted(Path(hearthlake.__file__).parent.glob("*/sql/*.sql"))
    if file.stem in JOBS
}
LOG_START = datetime(2025, 6, 19, 20, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write Parquet tables from mappings or tuples of leading columns. Omitted values are null."""
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        types = TABLES[name].types
        records = [
            r if isinstance(r, Mapping) else dict(zip(types, r))
            for r in tables.get(name, [])
        ]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: Path | str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def log(*requests: tuple[str, Mapping]) -> list[dict]:
    """Build a request log from (kind, arguments) pairs, numbered from 1 and one minute apart."""
    return [
        {
            "request_seq": seq,
            "requested_at": LOG_START + timedelta(minutes=seq),
            "batch_id": 1,
            "kind": kind,
            **arguments,
        }
        for seq, (kind, arguments) in enumerate(requests, start=1)
    ]


def make_df(spark, ddl: str, values: Iterable[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in values], ddl
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are naive UTC to match DuckDB."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        _normalize_row(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )
        for value in row
    )


def assert_rows(actual_df: DataFrame, expected: Iterable) -> None:
    """Assert the DataFrame has exactly the expected rows (tuples or mappings), in any order."""
    expected_rows = [
        _normalize_row(
            [row.get(c) for c in actual_df.columns] if isinstance(row, Mapping) else row
        )
        for row in expected
    ]
    actual_rows = sorted(rows(actual_df), key=_row_sort_key)
    expected_rows = sorted(expected_rows, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple("" if isinstance(v, float) else repr(v) for v in row)
    return non_float_key, tuple(v for v in row if isinstance(v, float))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override session config for a test, including any threads it starts."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each stage it executes."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark evicts skipped stages from the status store first, even recent ones.
    retained_ids = (
        stage_id for stage_id in sorted(stage_ids) if tracker.getStageInfo(stage_id)
    )
    attempts = map(context.statusStore().lastStageAttempt, retained_ids)
    return [attempt for attempt in attempts if attempt.numCompleteTasks()]


@contextmanager
def interrupted_at(step: str, published: bool = False):
    """Inject and expect a failure just before or just after a warehouse step is published."""
    original_publish = filesystem.publish_text

    def publish_with_failure(spark, path: str, text: str) -> None:
        is_target = path.endswith(f"-{step}.json")
        if published or not is_target:
            original_publish(spark, path, text)
        if is_target:
            raise OSError("simulated stop")

    with patch.object(filesystem, "publish_text", publish_with_failure):
        with pytest.raises(Exception, match="simulated stop"):
            yield

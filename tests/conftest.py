import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest

from hearthlake import build_session, open_database
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional UTC offset exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path_factory):
    """Return a factory that writes tables to a new data directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp(uuid4().hex), tables)


@pytest.fixture
def database(spark, folder):
    """Return a factory that opens a database with the given tables; omitted tables are empty."""
    return lambda **tables: open_database(spark, folder(**tables))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def started_cases() -> dict:
    return {}


@pytest.fixture
def together(request, started_cases):
    """Run all selected cases of a parametrized test concurrently, reporting each separately.

    Spark's scheduling overhead dominates jobs on small tables, so this is much faster.
    """

    def run_concurrently(check) -> None:
        if request.node not in started_cases:
            cases = [
                item for item in request.session.items if item.obj is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    started_cases[case] = pool.submit(check, **case.callspec.params)
        started_cases[request.node].result()

    return run_concurrently


@pytest.fixture
def at_scale(spark):
    """Disable auto-broadcast joins and partition coalescing to exercise large-table code paths."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield

"""Test that each job with a reference SQL file matches DuckDB's result for that query."""

import pytest

from hearthlake.jobs.catalog import JOBS
from tests.markets import generate_market
from tests.support import SQL_FILES, assert_rows, connect_duckdb


def assert_matches_sql(spark, job: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(
        SQL_FILES[job].read_text(encoding="utf-8")
    )
    actual_df = JOBS[job](spark, data_dir)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("job", SQL_FILES)
def test_matches_sql_on_sample_data(spark, data_root, together, job):
    together(lambda job: assert_matches_sql(spark, job, str(data_root / "sf0.01")))


@pytest.mark.parametrize("job", SQL_FILES)
def test_matches_sql_on_dirty_data_with_large_scale_plans(
    spark, folder, at_scale, together, job
):
    together(
        lambda job: assert_matches_sql(spark, job, folder(**generate_market(seed=1)))
    )

"""Test that jobs run on empty input tables."""

import pytest

from hearthlake.jobs.catalog import JOBS

JOBS_REQUIRING_OTHER_INPUT = ("load_csv", "diff_versions")

# These jobs report on tables, columns or steps, so they return rows even for empty input.
ROW_COUNTS = {
    "inventory_counts": 1,
    "next_ids": 10,
    "check_dependencies": 19,
    "discover_dependencies": 98,
    "table_stats": 24,
    "approx_distinct_stats": 53,
    "load_database": 11,
    "run_report_suite": 14,
    "run_business_cycle": 9,
    "report_extracts": 6,
    "maintain_stored_stats": 68,
}


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in JOBS_REQUIRING_OTHER_INPUT]
)
def test_job_handles_empty_tables(spark, folder, together, job):
    def check(job):
        assert len(JOBS[job](spark, folder()).collect()) == ROW_COUNTS.get(job, 0)

    together(check)

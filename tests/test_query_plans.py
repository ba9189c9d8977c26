"""Tests for the physical plan properties that jobs need to run at scale."""

import pytest
from pyspark.sql import DataFrameWriter

from hearthlake.jobs import reports
from hearthlake.jobs.catalog import JOBS
from hearthlake.plans import business_cycle
from hearthlake.session import prefer_hash_joins

EXPENSIVE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plans_of(spark, sample, plan_of, monkeypatch):
    """Return a function that captures the physical plans of a job's writes and its result."""

    def capture_plans(job: str) -> str:
        plans = []
        original_write = DataFrameWriter.parquet

        def recording_write(writer, path):
            plans.append(plan_of(writer._df))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
        result = JOBS[job](spark, sample)
        return "".join([*plans, plan_of(result)])

    return capture_plans


@pytest.mark.parametrize(
    "job",
    [
        "affordable_listings",
        "ambiguous_addresses",
        "close_sold_listings",
        "days_on_market",
        "high_budget_buyers",
        "inventory_counts",
        "lead_shortlists",
        "recommend_homes",
    ],
)
def test_inequality_and_substring_joins_avoid_expensive_operators(plans_of, job):
    plans = plans_of(job)
    assert not [node for node in EXPENSIVE_OPERATORS if node in plans]


def test_range_partitions_are_not_repartitioned_by_hash(plans_of):
    first_write = plans_of("mortgage_history").split("== Physical Plan ==")[1]
    assert (
        "rangepartitioning" in first_write
        and "hashpartitioning(_slice" not in first_write
    )


@pytest.mark.parametrize(
    ("job", "key", "pushed"),
    [
        ("agent_portfolio", {"agent_id": 42}, "EqualTo(agent_id,42)"),
        ("active_listing_count", {"property_id": 950}, "EqualTo(property_id,950)"),
        ("property_by_address", {"address": "1 Elm"}, "EqualTo(address,1 Elm)"),
        (
            "handover_check",
            {"agent_id": 17, "new_agent_id": 42},
            "In(agent_id, [17,42])",
        ),
        ("affordable_listings", {"buyer_id": 135}, "LessThanOrEqual(price,"),
    ],
)
def test_key_lookup_uses_predicate_pushdown(spark, sample, plan_of, job, key, pushed):
    assert pushed in plan_of(JOBS[job](spark, sample, **key))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(reports.top_family_homes(spark, sample))
    assert "GreaterThanOrEqual(bedrooms,3)" in plan
    assert "GreaterThanOrEqual(school_rating,8)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "area_sqft" not in plan and "email" not in plan


@pytest.mark.parametrize(
    "job", [reports.agent_portfolio, reports.priciest_per_neighborhood]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("record_sales", 33),
        ("enforce_one_active_listing", 38),
        ("backfill_neighborhoods", 37),
    ],
)
def test_spark_job_count_is_bounded_for_large_tables(
    spark, sample, at_scale, job, most
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    JOBS[job](spark, sample).collect()
    assert scheduler.numTotalJobs() - jobs_before <= most


def test_spark_job_count_is_bounded_for_agent_reassignment(spark, data_root):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    JOBS["reassign_agents"](spark, str(data_root / "sf0.1")).collect()
    assert scheduler.numTotalJobs() - jobs_before <= 41


def test_backfill_writes_full_home_rows_once(spark, sample, monkeypatch):
    written_columns = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        written_columns.extend(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    JOBS["backfill_neighborhoods"](spark, sample)
    assert written_columns.count("address") == 1


def test_table_shared_across_stages_is_scanned_once(spark, database, plan_of):
    metrics = business_cycle._compute_market_metrics(
        spark, [database(agents=[(1,), (2,)])] * 3
    )
    assert plan_of(metrics).count("Location: ") <= 6
    assert dict(metrics.select("stage", "total_agents").collect()) == {0: 2, 1: 2, 2: 2}


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "ShuffledHashJoin"), (100, "SortMergeJoin")]
)
def test_hash_join_requires_small_build_side(
    spark, at_scale, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr("hearthlake.session.MAX_HASHED_BYTES", limit)
    with prefer_hash_joins(spark):
        joined = spark.range(2000).join(spark.range(0, 2000, 2), "id")
        assert len(joined.collect()) == 1000
    assert join in plan_of(joined).partition("== Initial Plan ==")[0]

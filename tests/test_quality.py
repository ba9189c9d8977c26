"""Test data profiles and sketches against exact results from DuckDB."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import pytest

from hearthlake.database import Database
from hearthlake.jobs import quality, reports
from hearthlake.quality.dependencies import check_dependency, discover_dependencies
from hearthlake.quality.groups import fingerprint
from hearthlake.quality.profile import MAIN_TABLES, SKEW_PRONE_COLUMNS
from hearthlake.schema import BASE_TABLES
from tests.markets import generate_market
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    rows,
    collect_stage_metrics,
)


@pytest.fixture(params=["large", "messy"])
def data_dir(request, data_root, folder) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else folder(**generate_market(6))
    )


def test_exact_profile(spark, data_dir):
    conn, expected = connect_duckdb(data_dir), []
    for table in MAIN_TABLES:
        for column, dtype in BASE_TABLES[table].types.items():
            min_max_sql = f"min({column})::DOUBLE, max({column})::DOUBLE, NULL, NULL"
            if dtype in ("string", "date"):
                min_max_sql = f"NULL, NULL, min({column})::TEXT, max({column})::TEXT"
            expected += conn.execute(
                f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), "
                f"count(DISTINCT {column}), {min_max_sql} FROM {table}"
            ).fetchall()
    assert_rows(quality.table_stats(spark, data_dir), expected)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    conn = connect_duckdb(data_dir)
    profile = rows(quality.approx_distinct_stats(spark, data_dir))
    assert len(profile) == sum(len(table.columns) for table in BASE_TABLES.values())
    for table, column, row_cnt, null_cnt, estimate in profile:
        query = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((total, non_null, distinct),) = conn.execute(query).fetchall()
        assert (row_cnt, null_cnt) == (total, total - non_null)
        assert estimate == pytest.approx(distinct, rel=0.05)


def test_common_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    conn = connect_duckdb(data_dir)
    result = rows(quality.approx_common_values(spark, data_dir))
    for table, columns in SKEW_PRONE_COLUMNS.items():
        for column in columns:
            query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
            counts = dict(conn.execute(query).fetchall())
            total = sum(counts.values())
            reported = {row[2]: row[3:] for row in result if row[:2] == (table, column)}
            assert {key for key, n in counts.items() if n >= 0.005 * total} <= set(
                reported
            )
            for key, (value_rows, estimate) in reported.items():
                assert value_rows == total and counts[key] >= 0.003 * total
                assert abs(estimate - counts[key]) <= 0.001 * total


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    query = "SELECT neighborhood_id, list(price) FROM homes WHERE price IS NOT NULL GROUP BY 1"
    groups = {
        ("neighborhood", n): p
        for n, p in connect_duckdb(data_dir).execute(query).fetchall()
    }
    groups["market", None] = [price for prices in groups.values() for price in prices]
    quantiles = rows(reports.approx_price_quantiles(spark, data_dir))
    assert len(quantiles) == len(groups)
    for scope, neighborhood_id, n, *estimates in quantiles:
        prices = groups[scope, neighborhood_id]
        assert n == len(prices) and estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (q + 0.01) * n + 1
            assert sum(price <= estimate for price in prices) >= (q - 0.01) * n - 1


def test_neighborhood_reach_is_within_five_percent(spark, data_dir):
    query = """
        SELECT neighborhood_id, (count(*), count(DISTINCT buyer_id))
        FROM (FROM favorites UNION ALL SELECT buyer_id, property_id FROM inspections)
        JOIN homes USING (property_id)
        WHERE buyer_id IS NOT NULL AND neighborhood_id IS NOT NULL GROUP BY 1
    """
    exact = dict(connect_duckdb(data_dir).execute(query).fetchall())
    reach = rows(reports.approx_neighborhood_reach(spark, data_dir))
    assert len(reach) == len(exact)
    for neighborhood_id, contacts, estimate in reach:
        assert contacts == exact[neighborhood_id][0]
        assert estimate == pytest.approx(exact[neighborhood_id][1], rel=0.05)


def test_functional_dependency_can_hold_for_non_unique_determinant(spark):
    df = make_df(
        spark,
        "a int, b double, c int",
        [(None, 0.0, 1), (None, -0.0, None), (2, 1.0, 1)],
    )
    assert rows(check_dependency(df, ["a"], ["b"])) == [("a", 2, 1, 0, True, False)]
    assert rows(check_dependency(df, ["a"], ["c"])) == [("a", 2, 1, 1, False, False)]


@pytest.mark.parametrize(
    ("check", "table"),
    [
        (quality.check_unique, "homes"),
        (quality.check_domains, "homes"),
        (quality.check_foreign_keys, "agents"),
    ],
)
def test_check_raises_for_table_without_matching_constraint(
    spark, folder, check, table
):
    with pytest.raises(ValueError, match=f"There is no .* in {table}"):
        check(spark, folder(), tables=[table])


def test_hash_collision_does_not_mask_dependency_violation(spark, monkeypatch):
    def fake_fingerprint(columns, seed):
        return "0L" if seed == "0" else fingerprint(columns, seed)

    monkeypatch.setattr("hearthlake.quality.dependencies.fingerprint", fake_fingerprint)
    df = make_df(spark, "x int, y int", [(1, 1), (1, 2), (2, 3), (2, 3)])
    assert rows(check_dependency(df, ["x"], ["y"]), "conflicting_groups") == [(1,)]


def run_dependency_discovery(spark, ddl: str, values: list[tuple]) -> list[tuple]:
    db = Database(spark, {"given": make_df(spark, ddl, values)})
    dependencies = discover_dependencies(db, ["given"])
    return rows(dependencies, "determinant", "dependent", "group_cnt", "rows_to_remove")


@pytest.mark.parametrize("pairs_per_task", [50, 1_000_000])
def test_discovery_separates_nulls_and_unique_strings(
    spark, at_scale, monkeypatch, pairs_per_task
):
    patch_target = "hearthlake.quality.dependencies.COUNTED_PAIRS_PER_TASK"
    monkeypatch.setattr(patch_target, pairs_per_task)
    values = [
        (
            [None, "", "a", "A", f"lone {i}"][i % 5],
            [None, -1, 0][i % 3],
            [None, date(1969, 12, 31), date(1970, 1, 1), date(2025, 1, 1)][i % 4],
            [None, 0.0, -0.0, 1.5][i // 10],
            [None, "b", f"lone {i}"][i // 15],
        )
        for i in range(40)
    ]
    values += values[:3]
    expected = []
    for (left, determinant), (right, dependent) in permutations(enumerate("snedt"), 2):
        groups = defaultdict(Counter)
        for row in values:
            groups[row[left]][row[right]] += 1
        retained_count = sum(max(group.values()) for group in groups.values())
        expected.append(
            (determinant, dependent, len(groups), len(values) - retained_count)
        )
    ddl = "s string, n int, e date, d double, t string"
    assert sorted(run_dependency_discovery(spark, ddl, values)) == sorted(expected)


def test_discovery_limits_pairs_per_task(spark, at_scale, monkeypatch):
    patch_target = "hearthlake.quality.dependencies.COUNTED_PAIRS_PER_TASK"
    monkeypatch.setattr(patch_target, 1000, raising=False)
    ddl = ", ".join(f"c{column} bigint" for column in range(8))
    values = [(i % 999,) * 8 for i in range(1000)]
    stages = collect_stage_metrics(
        spark, lambda: run_dependency_discovery(spark, ddl, values)
    )
    map_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    reduce_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert 20_000 < map_stage.shuffleWriteRecords() <= 1000 * map_stage.numTasks()
    assert 20_000 < reduce_stage.shuffleReadRecords() <= 1000 * reduce_stage.numTasks()


def test_discovery_does_not_generate_pairs_for_unique_strings(spark, at_scale):
    ddl = "name string, " + ", ".join(f"c{column} int" for column in range(8))
    values = [(f"name {i % 999}", *[i % 2] * 8) for i in range(1000)]
    stages = collect_stage_metrics(
        spark, lambda: run_dependency_discovery(spark, ddl, values)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * len(values)

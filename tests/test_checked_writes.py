"""Tests for constraint enforcement on writes and for diffs between stored versions."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthlake import Change, Warehouse, open_database
from hearthlake.changes.deletes import delete_where
from hearthlake.changes.rows import insert_rows, update_where
from hearthlake.database import DELETED, Edit, Upsert
from hearthlake.errors import DataError, VerificationError
from hearthlake.jobs import changes
from hearthlake.plans.statements import publish_statement
from hearthlake.plans.versions import diff_versions
from hearthlake.quality.differences import diff_table
from hearthlake.sources.sinks import read_report
from tests.support import assert_rows, make_df, rows, collect_stage_metrics

MARKET = {
    "agents": [(1, "Ada"), (5, "Bo")],
    "homes": [{"property_id": 1, "agent_id": 1, "neighborhood_id": 99}],
    "listings": [(1, 1, None, "available")],
}


def make_insert(*records: dict):
    return partial(insert_rows, rows=records)


def make_agent_id_update(old_id: int, new_id: int):
    return partial(
        update_where,
        condition=F.col("agent_id") == old_id,
        assignments={"agent_id": F.lit(new_id)},
    )


@pytest.mark.parametrize(
    "reason", ["second_active", "duplicate_key", "still_referenced"]
)
def test_constraint_violation_publishes_nothing(
    spark, folder, tmp_path, together, reason
):
    def check(reason):
        table, plan = {
            "second_active": (
                "listings",
                make_insert({"property_id": 1, "status": "available"}),
            ),
            "duplicate_key": ("listings", make_insert({"listing_id": 1})),
            "still_referenced": ("agents", make_agent_id_update(1, 2)),
        }[reason]
        warehouse = Warehouse(spark, str(tmp_path / reason), folder(**MARKET))
        with pytest.raises(DataError, match=reason):
            warehouse.run("write", plan, table=table)
        assert not (tmp_path / reason).exists()

    together(check)


RAW_CHANGES = {
    "deleting upsert": lambda db: Change(
        upserted={
            "agents": Upsert(
                db["agents"].withColumn(DELETED, F.lit(True)), ["agent_id"]
            )
        }
    ),
    "bare delete": lambda db: Change(edited={"agents": [Edit()]}),
    "emptied parent": lambda db: Change(replaced={"agents": db["agents"].limit(0)}),
    "doubled table": lambda db: Change(
        replaced={"agents": db["agents"].union(db["agents"])}
    ),
}


@pytest.mark.parametrize("kind", RAW_CHANGES)
def test_all_write_types_enforce_constraints(spark, folder, tmp_path, together, kind):
    def check(kind):
        warehouse = Warehouse(spark, str(tmp_path / kind), folder(**MARKET))
        reason = "duplicate_key" if kind == "doubled table" else "still_referenced"
        with pytest.raises(DataError, match=reason):
            warehouse.run("write", RAW_CHANGES[kind])
        assert not (tmp_path / kind).exists()

    together(check)


def test_update_validates_only_assigned_columns(spark, folder, out):
    warehouse = Warehouse(spark, out, folder(**MARKET))
    update_args = {
        "table": "homes",
        "condition": F.lit(True),
        "assignments": {"price": F.lit(1)},
    }
    assert warehouse.run("price", update_where, **update_args).rows_affected == 1
    result = warehouse.run("renumber", make_agent_id_update(5, 6), table="agents")
    assert_rows(result.db.ids("agents"), [(1,), (6,)])


def test_rejected_statement_does_not_block_later_statements(spark, folder, out):
    warehouse = Warehouse(spark, out, folder(**MARKET))
    logged_at = datetime(2025, 7, 1, tzinfo=UTC)
    valid_row = {"property_id": 1}
    invalid_row = {"property_id": 2, "buyer_id": 2}
    for step, plan, expected in [
        ("both", make_insert(valid_row, invalid_row), (2, 0, 0, 0, 1, 0, False, 0)),
        (
            "sound",
            partial(make_insert(valid_row), logged_at=logged_at),
            (1, 0, 0, 0, 0, 0, True, 1),
        ),
    ]:
        assert rows(publish_statement(warehouse, step, "sale_transactions", plan)) == [
            expected
        ]
    db = warehouse.database()
    assert_rows(db["transaction_audit"].select("tx_id", "logged_at"), [(1, logged_at)])
    assert rows(db["refused_rows"], "step", "reasons") == [
        ("both", ["unknown_buyer_id", "unknown_property_id"])
    ]


@pytest.mark.parametrize("max_patches", [0, 1])
def test_append_preserves_rows_with_or_without_pending_patches(spark, out, max_patches):
    warehouse = Warehouse(spark, out, max_patches=max_patches)
    base_df, patch_df, append_df = (
        make_df(spark, "key int, step int", [(1, step)]) for step in range(3)
    )
    warehouse.run("first", lambda _: Change(inserted={"state": base_df}))
    warehouse.run(
        "patch", lambda _: Change(upserted={"state": Upsert(patch_df, ["key"])})
    )
    warehouse.run("append", lambda _: Change(inserted={"state": append_df}))
    assert_rows(warehouse.database()["state"], [(1, 1), (1, 2)])


def test_diff_reports_only_net_changes(spark, folder, out, tmp_path):
    source_dir = folder(agents=[(1, "Ada"), (2, "Bo"), (3, "Cy")])
    report_dir = str(tmp_path / "diff")
    warehouse = Warehouse(spark, out, source_dir)
    warehouse.run("empty", delete_where, table="agents", condition=F.lit(True))
    new_rows = [
        {"agent_id": 1, "name": "Ada"},
        {"agent_id": 2, "name": "bo", "phone": ""},
        {},
    ]
    warehouse.run("refill", make_insert(*new_rows), table="agents")
    assert_rows(
        diff_versions(
            spark, source_dir, out, report_dir, tables=["agents", "homes"]
        ).drop("table_name"),
        [(2, "updated", "name,phone"), (3, "deleted", None), (4, "inserted", None)],
    )
    names_df = read_report(spark, f"{report_dir}/agents").selectExpr(
        "old.name AS was", "new.name"
    )
    assert_rows(names_df, [("Bo", "bo"), ("Cy", None), (None, None)])
    assert (
        diff_versions(spark, out, out, old_step="empty", tables=["agents"]).count() == 3
    )


def test_diff_skips_rows_in_shared_files(spark, folder, out, monkeypatch):
    source_dir = folder(agents=[(1, "Ada"), (2, "Bo")])
    compared_ids = []
    Warehouse(spark, out, source_dir).run(
        "add", make_insert({"name": "Cy"}), table="agents"
    )

    def spy_diff_table(old_df, new_df):
        compared_ids.append((rows(old_df, "agent_id"), rows(new_df, "agent_id")))
        return diff_table(old_df, new_df)

    monkeypatch.setattr("hearthlake.plans.versions.diff_table", spy_diff_table)
    diff_df = diff_versions(spark, source_dir, out, tables=["agents"])
    assert_rows(diff_df, [("agents", 3, "inserted", None)])
    assert compared_ids == [([], [(3,)])]


def test_diff_detects_duplicate_of_id_in_shared_file(spark, out):
    warehouse = Warehouse(spark, out)
    base_df, duplicate_df = (
        make_df(spark, "key int, step int", [(1, step)]) for step in range(2)
    )
    warehouse.run("first", lambda _: Change(inserted={"state": base_df}))
    warehouse.run("again", lambda _: Change(inserted={"state": duplicate_df}))
    with pytest.raises(VerificationError, match="unexplained"):
        diff_versions(spark, out, out, old_step="first", tables=["state"])


def test_diff_compares_and_verifies_in_single_scan(spark, folder):
    old_dir = folder(agents=[(agent_id, "Ada") for agent_id in range(1000)])
    new_dir = folder(
        agents=[
            (agent_id, "Ada" if agent_id % 2 else None) for agent_id in range(10, 1020)
        ]
    )
    stages = collect_stage_metrics(
        spark, lambda: diff_versions(spark, old_dir, new_dir, tables=["agents"])
    )
    assert sum(stage.inputRecords() for stage in stages) == 1000 + 1010


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([], [], []),
        ([], [(1,)], [(1, "inserted")]),
        ([(1,)], [], [(1, "deleted")]),
        ([(None,)], [(None,)], [(None, "deleted"), (None, "inserted")]),
        ([(1, "a"), (1, "b")], [(1, "a"), (1, "b")], [(1, "updated")] * 2),
    ],
)
def test_diff_handles_empty_tables_and_null_or_duplicate_ids(
    spark, folder, old, new, expected
):
    diff_df = diff_versions(
        spark, folder(agents=old), folder(agents=new), tables=["agents"]
    )
    assert_rows(diff_df.select("row_id", "change_type"), expected)


def test_diff_detects_id_duplicated_in_only_one_version(spark, folder):
    old_dir = folder(agents=[(1,)])
    new_dir = folder(agents=[(1,)] * 3)
    with pytest.raises(VerificationError, match="leave -2 rows unexplained"):
        diff_versions(spark, old_dir, new_dir, tables=["agents"])


def test_diff_recounts_when_observation_double_counts(spark, folder, monkeypatch):
    monkeypatch.setattr(Observation, "get", {"total": 2})
    diff_df = diff_versions(
        spark, folder(agents=[(1,)]), folder(agents=[(2,)]), tables=["agents"]
    )
    assert_rows(
        diff_df.select("row_id", "change_type"), [(1, "deleted"), (2, "inserted")]
    )


def test_diff_detects_patch_over_shared_files(spark, out):
    warehouse = Warehouse(spark, out, max_patches=1)
    base_df, patch_df = (
        make_df(spark, "key int, step int", [(1, step)]) for step in range(2)
    )
    warehouse.run("first", lambda _: Change(inserted={"state": base_df}))
    warehouse.run(
        "patch", lambda _: Change(upserted={"state": Upsert(patch_df, ["key"])})
    )
    diff_df = diff_versions(spark, out, out, old_step="first", tables=["state"])
    assert_rows(diff_df, [("state", 1, "updated", "step")])


def test_buyer_merge_preserves_child_rows_and_id_sequence(spark, folder, out):
    source_dir = folder(
        buyers=[(1, "", "a"), (2, "", "A")],
        sale_transactions=[(1, 2), (2, 9)],
        favorites=[
            (1, 5),
            (1, 5),
            (1, None),
            (2, 5),
            (2, 6),
            (2, 6),
            (2, None),
            (None, 6),
        ],
    )
    changes.merge_duplicate_buyers(spark, source_dir, out_dir=out)
    db = open_database(spark, out)
    assert_rows(
        db["sale_transactions"].select("transaction_id", "buyer_id"), [(1, 1), (2, 9)]
    )
    assert_rows(db["favorites"], [(1, 5), (1, 5), (1, None), (1, 6), (None, 6)])
    assert rows(db.ids("buyers")) == [(1,)] and db.last_id("buyers") == 2

"""Tests for storage: CSV files, sorted extracts, scratch space and warehouse commits."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthlake import Change, Warehouse, open_database
from hearthlake.changes.deletes import delete_properties
from hearthlake.changes.homes import discount_price_band
from hearthlake.database import Upsert
from hearthlake.sources import filesystem
from hearthlake.sources import warehouse as warehouse_module
from hearthlake.sources.scratch import (
    frees_scratch,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from hearthlake.sources.sinks import (
    export_tables,
    read_report,
    find_report_path,
    stage_result,
    write_clustered,
    write_report,
)
from tests.support import assert_rows, make_df, log, rows, write_tables

HOME = {"property_id": 1, "price": 500000.0, "neighborhood_id": 12}


@pytest.mark.parametrize("partitions", [1, 24])
def test_csv_round_trip_preserves_arbitrary_text(spark, out, partitions):
    rng = random.Random(0)
    # Generate synthetic strings from every character that CSV treats specially.
    tokens = [
        *",\"\\\n\r\t #'a",
        "\r\n",
        "é😀",
        "\0",
        "\ufeff",
        "\u2028",
        "NULL",
        "\\N",
    ]
    texts = [None, "", *tokens, "x" * 100_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)]
    numbers = [None, 0.1 + 0.2, 1e-300, -1.5e22]
    values = [(None,) * 3] + [
        (text, rng.choice(numbers), rng.choice(texts)) for text in texts
    ]
    df = make_df(spark, "a string, x double, b string", values).repartition(partitions)
    assert sorted(rows(write_report(df, out, file_format="csv")), key=repr) == sorted(
        values, key=repr
    )


def test_write_report_supports_atomic_overwrite_and_append(spark, out):
    write_report(spark.range(5), out)
    assert rows(write_report(spark.range(7, 8), out)) == [(7,)]
    with pytest.raises(Exception, match="disk full"):
        write_report(spark.range(3).filter(F.raise_error("disk full").isNull()), out)
    assert rows(read_report(spark, out)) == [(7,)]
    assert_rows(write_report(spark.range(1), out, append=True), [(7,), (0,)])
    with pytest.raises(ValueError, match="another format"):
        write_report(spark.range(1), out, "csv", append=True)


def test_external_readers_see_only_latest_report(spark, out):
    for num_rows in (5, 2):
        write_report(spark.range(num_rows), out)
    assert (
        sum(pq.read_metadata(path).num_rows for path in Path(out).rglob("*.parquet"))
        == 2
    )
    assert spark.read.parquet(out).count() == 2


def test_interrupted_overwrite_leaves_complete_report(spark, out, monkeypatch):
    write_report(spark.range(5), out)
    original_rename = filesystem.rename

    def fail_on_final_rename(spark, path, new_path):
        if new_path == out:
            raise OSError("simulated stop")
        original_rename(spark, path, new_path)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(filesystem, "rename", fail_on_final_rename)
        write_report(spark.range(2), out)
    assert read_report(spark, out).count() == 2
    assert write_report(spark.range(3), out).count() == 3


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="notes.txt"):
        write_report(spark.range(1), str(tmp_path))


def test_clustered_write_sorts_and_splits_hot_key_across_files(spark, at_scale, out):
    prices_df = spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 50, nullif(id % 101, 0)) AS price"
    )
    assert (
        write_clustered(prices_df, out, [F.desc_nulls_first("price")]).count() == 4000
    )
    paths = sorted(Path(find_report_path(spark, out)).glob("*.parquet"))
    prices_per_file = [pq.read_table(path)["price"].to_pylist() for path in paths]
    prices_in_file_order = [
        999 if price is None else price
        for prices in prices_per_file
        for price in prices
    ]
    assert prices_in_file_order == sorted(prices_in_file_order, reverse=True)
    assert max(map(len, prices_per_file)) < 1000


def test_staged_result_is_unaffected_by_source_changes(spark, tmp_path):
    homes_df = open_database(spark, write_tables(tmp_path, {"homes": [(1,)]})).ids(
        "homes"
    )
    stage_result(homes_df, "staged_homes")
    write_tables(tmp_path, {"homes": [(2,)]})
    assert rows(spark.table("staged_homes")) == [(1,)]


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    initial_paths = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_scope():
        materialize(outer_df)
        assert set(Path(get_shared_folder(spark)).iterdir()) > initial_paths
    assert set(Path(get_shared_folder(spark)).iterdir()) == initial_paths


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    @frees_scratch
    def job():
        max_id = materialize(materialize(spark.range(4))).agg(F.max("id")).scalar()
        return materialize(spark.range(1)).withColumn("largest", max_id)

    initial_paths = set(Path(get_shared_folder(spark)).iterdir())
    result_df = job()
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - initial_paths) == 2
    assert rows(result_df) == [(0, 3)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_warehouse_step_is_idempotent(spark, folder, out):
    source = folder(homes=[HOME])
    for _ in range(2):
        step = Warehouse(spark, out, source).run("promotion", discount_price_band)
        assert (step.rows_affected, rows(step.db["homes"], "price")) == (
            1,
            [(485000.0,)],
        )
    assert rows(open_database(spark, source)["homes"], "price") == [(500000.0,)]
    with pytest.raises(ValueError, match="already holds"):
        Warehouse(spark, out, source).run("promotion", discount_price_band, factor=0.5)


def test_warehouse_accepts_new_request_log_but_rejects_different_source(
    spark, folder, out
):
    Warehouse(spark, out, folder(homes=[HOME])).run("promotion", discount_price_band)
    new_source = folder(change_requests=log(("delete_property", {"property_id": 1})))
    with pytest.raises(ValueError, match="not started from"):
        Warehouse(spark, out, new_source)
    reopened = Warehouse(
        spark, out, request_log=f"{new_source}/change_requests.parquet"
    )
    assert reopened.run("deletes", delete_properties).db["homes"].isEmpty()


def test_failed_write_commits_no_tables(spark, folder, out):
    def build_failing_change(db):
        failing_df = db["homes"].withColumn(
            "address", F.raise_error("disk full").cast("string")
        )
        return Change(
            replaced={"agents": db["agents"].limit(0), "homes": failing_df},
            screened=True,
        )

    source = folder(agents=[(1,)], homes=[HOME])
    with pytest.raises(Exception, match="disk full"):
        Warehouse(spark, out, source).run("step", build_failing_change)
    reopened = Warehouse(spark, out, source)
    assert reopened.steps == [] and reopened.database()["agents"].count() == 1
    assert reopened.run("step", discount_price_band).rows_affected == 1


def test_warehouse_rejects_overlapping_input_and_output_paths(spark, folder):
    source = folder()
    for root in (source, f"{source}/inside", str(Path(source).parent)):
        with pytest.raises(ValueError, match="overlaps"):
            Warehouse(spark, root, source)


def test_compaction_preserves_upserted_and_appended_rows(spark, out, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 3)
    warehouse, expected, rng = (
        Warehouse(spark, out, max_patches=2),
        {},
        random.Random(1),
    )
    for step in range(8):
        upsert_rows = [
            (key, step, rng.random() < 0.3) for key in rng.sample(range(6), 3)
        ]
        upsert = Upsert(
            make_df(spark, "key int, step int, _deleted boolean", upsert_rows), ["key"]
        )
        change = Change(
            upserted={"state": upsert}, inserted={"log": spark.range(step, step + 1)}
        )
        db = warehouse.run(f"step-{step}", lambda _, change=change: change).db
        expected |= {key: None if deleted else step for key, _, deleted in upsert_rows}
        assert_rows(
            db["state"], [(key, s) for key, s in expected.items() if s is not None]
        )
        assert_rows(db["log"], zip(range(step + 1)))


def test_exported_tables_are_standalone_parquet(spark, folder, out, tmp_path):
    step = Warehouse(spark, out, folder(homes=[HOME])).run(
        "promotion", discount_price_band
    )
    export_tables(step.db, str(tmp_path / "copy"), ["homes"])
    assert pq.read_table(tmp_path / "copy" / "homes.parquet")["price"].to_pylist() == [
        485000.0
    ]

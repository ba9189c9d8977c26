"""Tests for copy-on-write: only files containing affected rows are rewritten; the rest are reused."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthlake import Warehouse, open_database
from hearthlake.changes.agents import reassign_agents
from hearthlake.changes.deletes import delete_properties, delete_where
from hearthlake.changes.listing_guard import enforce_one_active_listing
from hearthlake.changes.rows import update_where
from hearthlake.changes.sales import record_sales
from tests.one_by_one import Office
from tests.support import assert_rows, log, read_tables, rows

NUM_FILES = 20
IDS = range(2 * NUM_FILES)
MARKET = {
    "agents": [(i,) for i in IDS],
    "homes": [{"property_id": i, "agent_id": i, "price": 1.0} for i in IDS],
    "listings": [(i, i, None, "available") for i in IDS],
    "sellers": [{"seller_id": i, "property_id": i} for i in IDS],
    "favorites": [(i, 0) for i in IDS],
}
REQUESTS = log(
    ("sale", {"property_id": 7}),
    ("put_listing", {"listing_id": 9, "status": "sold"}),
    ("reassign_agent", {"agent_id": 11, "new_agent_id": 30}),
    ("delete_property", {"property_id": 13}),
)
OPERATIONS = {
    "sale": (record_sales, {"listings"}),
    "put_listing": (enforce_one_active_listing, {"listings"}),
    "reassign_agent": (reassign_agents, {"agents", "homes"}),
    "delete_property": (delete_properties, {"homes", "listings", "sellers"}),
}


@pytest.fixture
def plain(folder) -> str:
    return folder(**MARKET, change_requests=REQUESTS)


@pytest.fixture
def source(plain, tmp_path) -> str:
    """Write the test tables with two rows per file, under a path that requires URL encoding."""
    root = tmp_path / "in put+100%"
    for file in Path(plain).iterdir():
        table = pq.read_table(file)
        table_dir = root / file.name
        table_dir.mkdir(parents=True)
        for offset in range(0, max(len(table), 1), 2):
            pq.write_table(table.slice(offset, 2), table_dir / f"{offset}.parquet")
    return str(root)


def count_replaced_files(old_db, new_db) -> dict[str, int]:
    replaced_files = {
        name: set(old_db[name].inputFiles()) - set(new_db[name].inputFiles())
        for name in MARKET
    }
    return {name: len(files) for name, files in replaced_files.items() if files}


def test_consecutive_updates_and_deletes_rewrite_only_affected_files(
    spark, source, out
):
    warehouse = Warehouse(spark, out, source)
    property_id = F.col("property_id")
    initial_db = warehouse.database()
    assignments = {"price": F.col("price") * 2}
    for step, (key, replaced_count) in enumerate([(5, 1), (5, 1), (99, 1), (20, 2)]):
        update_kwargs = {
            "table": "homes",
            "condition": property_id == key,
            "assignments": assignments,
        }
        db = warehouse.run(f"update{step}", update_where, **update_kwargs).db
        assert count_replaced_files(initial_db, db) == {"homes": replaced_count}
        assert len(db["homes"].inputFiles()) == NUM_FILES
    warehouse.run("delete", delete_where, table="listings", condition=property_id < 3)
    db = open_database(spark, out)
    assert count_replaced_files(initial_db, db) == {"homes": 2, "listings": 2}
    assert_rows(db.ids("listings"), zip(IDS[3:]))
    expected_prices = dict.fromkeys(IDS, 1.0) | {5: 4.0, 20: 2.0}
    assert_rows(db["homes"].select("property_id", "price"), expected_prices.items())


@pytest.mark.parametrize("kind", OPERATIONS)
def test_single_request_rewrites_one_file_per_affected_table(
    spark, plain, source, tmp_path, together, kind
):
    def check(kind):
        operation, affected_tables = OPERATIONS[kind]
        warehouse = Warehouse(spark, str(tmp_path / kind), source)
        db = warehouse.serve(operation).db
        assert count_replaced_files(warehouse.starting_point(), db) == dict.fromkeys(
            affected_tables, 1
        )
        reference = Office(read_tables(plain)).serve(kind)
        for name in affected_tables:
            assert_rows(db[name], reference.tables[name])

    together(check)


def test_update_preserves_source_partition_columns(spark, database, tmp_path, out):
    listings_df = database(listings=[(1, 1, None, "sold"), (2, 2, None, "available")])[
        "listings"
    ]
    listings_df.write.partitionBy("status").parquet(
        str(tmp_path / "in" / "listings.parquet")
    )
    update_kwargs = {
        "condition": F.col("listing_id") == 1,
        "assignments": {"listing_id": F.lit(3)},
    }
    warehouse = Warehouse(spark, out, str(tmp_path / "in"))
    db = warehouse.run("update", update_where, table="listings", **update_kwargs).db
    assert sorted(rows(db["listings"], "listing_id", "status")) == [
        (2, "available"),
        (3, "sold"),
    ]

"""Streaming results are unaffected by out-of-order input, duplicates and restarts."""

from pathlib import Path

import pytest

from hearthlake import Database, open_database
from hearthlake.jobs import streams
from hearthlake.streaming.feeds import read_feed
from hearthlake.streaming.listing_guard import LISTING_REQUESTS, start_listing_guard
from hearthlake.streaming.runner import create_stream_warehouse
from tests.markets import generate_market
from tests.one_by_one import Office
from tests.support import (
    SQL_FILES,
    assert_rows,
    connect_duckdb,
    interrupted_at,
    log,
    rows,
)

MARKET = generate_market(13)


@pytest.fixture
def data_dir(folder) -> str:
    return folder(**MARKET)


@pytest.fixture
def run_with_stops(spark, data_dir, out):
    """Return a runner that interrupts a job twice, then runs it to completion.

    The first failure leaves a micro-batch published but unacknowledged; the second
    leaves one partially written.
    """

    def run(job):
        with interrupted_at("batch-0", published=True):
            job(spark, data_dir, out_dir=out)
        with interrupted_at("batch-2"):
            job(spark, data_dir, out_dir=out)
        return job(spark, data_dir, out_dir=out)

    return run


@pytest.mark.parametrize(
    "name", [name for name in SQL_FILES if name.startswith("stream_")]
)
def test_dashboards_match_reference_sql(run_with_stops, data_dir, name):
    expected = connect_duckdb(data_dir).execute(SQL_FILES[name].read_text()).fetchall()
    assert_rows(run_with_stops(getattr(streams, name)), expected)


def test_state_is_checkpointed_and_session_config_is_restored(spark, data_dir, out):
    original_conf = spark.conf.getAll
    streams.stream_favorite_counts(spark, data_dir, out_dir=out)
    assert list(Path(out, "_checkpoint", "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_sales_are_audited_exactly_once(run_with_stops):
    audit_df = run_with_stops(streams.stream_audit_sales)
    sales = MARKET["sale_transactions"]
    notes = [
        f"Sale recorded for property {sale['property_id'] or ''}" for sale in sales
    ]
    assert_rows(
        audit_df.select("tx_id", "note"),
        zip((s["transaction_id"] for s in sales), notes),
    )
    ids, timestamps = zip(*sorted(rows(audit_df, "id", "logged_at")))
    assert ids == tuple(range(1, len(sales) + 1))
    assert list(timestamps) == sorted(timestamps) and len(set(timestamps)) == 3


def test_sale_requests_are_recorded_exactly_once(spark, run_with_stops, out):
    recorded_df = run_with_stops(streams.stream_record_sales)
    reference = Office(MARKET | {"sale_transactions": [], "mortgages": []}).serve(
        "sale"
    )
    accepted_seqs = [
        seq for seq, outcome in reference.outcomes.items() if outcome == "accepted"
    ]
    sales = reference.tables["sale_transactions"]
    mortgages = reference.tables["mortgages"]
    expected = []
    for seq, sale, mortgage in zip(accepted_seqs, sales, mortgages):
        sold_count = len(
            reference.find("listings", property_id=sale["property_id"], status="sold")
        )
        expected.append(
            sale
            | mortgage
            | {"request_seq": seq, "sold_listings": sold_count, "audit_rows": 1}
        )
    assert_rows(recorded_df.drop("transaction_id"), expected)
    ids = {sale_id for (sale_id,) in rows(recorded_df, "transaction_id")}
    assert len(ids) == len(sales) and min(ids) > max(
        m["mortgage_id"] for m in MARKET["mortgages"]
    )
    db = open_database(spark, out)
    assert_rows(db["listings"], reference.tables["listings"])
    assert_rows(
        db["rejected_requests"].select("request_seq", "reason"), reference.rejected
    )


def test_homes_are_onboarded_exactly_once(spark, run_with_stops, out):
    onboarded_df = run_with_stops(streams.stream_onboard_properties)
    reference = Office(MARKET).serve("add_property")
    accepted_seqs = [
        seq for seq, outcome in reference.outcomes.items() if outcome == "accepted"
    ]
    homes, listings = (
        reference.tables[name][-len(accepted_seqs) :] for name in ("homes", "listings")
    )
    expected = [
        home | listing | {"request_seq": seq}
        for seq, home, listing in zip(accepted_seqs, homes, listings)
    ]
    assert_rows(onboarded_df.drop("property_id", "listing_id"), expected)
    assert_rows(onboarded_df.select("property_id", "listing_id"), expected)
    rejected_df = open_database(spark, out)["rejected_requests"]
    assert_rows(rejected_df.select("request_seq", "reason"), reference.rejected)


def test_out_of_order_listing_requests_match_sequential_processing(
    spark, run_with_stops, out
):
    listings_df = run_with_stops(streams.stream_listing_guard)
    reference = Office(MARKET).serve("put_listing")
    for row in reference.tables["listings"]:
        row["last_seq"] = reference.last_put.get(row["listing_id"])
    assert_rows(listings_df, reference.tables["listings"])
    rejected_df = open_database(spark, out)["rejected_requests"]
    assert_rows(rejected_df.select("request_seq", "reason"), reference.rejected)


def test_late_request_revises_previous_outcomes(spark, folder, out, tmp_path):
    def make_put_request(listing_id, property_id):
        return "put_listing", {
            "listing_id": listing_id,
            "property_id": property_id,
            "status": "available",
        }

    late, *on_time = log(
        make_put_request(10, 2),
        make_put_request(10, 1),
        make_put_request(11, 1),
        make_put_request(12, 2),
    )
    warehouse = create_stream_warehouse(spark, out, folder(homes=[(1,), (2,)]))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, requests, expected_listings, rejected_seq in [
        ("first", on_time, [(10, 1), (12, 2)], 3),
        ("second", [late], [(10, 2), (11, 1)], 4),
    ]:
        batch_file = Path(folder(change_requests=requests), "change_requests.parquet")
        (landing_dir / f"{name}.parquet").write_bytes(batch_file.read_bytes())
        feed = read_feed(spark, str(landing_dir), "change_requests", files_per_batch=1)
        start_listing_guard(feed, warehouse).awaitTermination()
        db = warehouse.database()
        assert_rows(
            db["listings"].select("listing_id", "property_id"), expected_listings
        )
        assert rows(db["rejected_requests"], "request_seq") == [(rejected_seq,)]


def test_request_history_is_read_only_for_late_requests(
    spark, folder, out, tmp_path, monkeypatch
):
    def make_put_request(listing_id, property_id, status):
        return "put_listing", {
            "listing_id": listing_id,
            "property_id": property_id,
            "status": status,
        }

    first, other_home, late, rejected, last = log(
        make_put_request(10, 1, "available"),
        make_put_request(20, 2, "available"),
        make_put_request(10, 1, "sold"),
        make_put_request(11, 1, "available"),
        make_put_request(12, 1, "available"),
    )
    accessed_tables = []
    original_getitem = Database.__getitem__
    monkeypatch.setattr(
        Database,
        "__getitem__",
        lambda db, name: accessed_tables.append(name) or original_getitem(db, name),
    )
    warehouse = create_stream_warehouse(spark, out, folder(homes=[(1,), (2,)]))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, requests, expected_ids, should_read_log in [
        ("first", [first, rejected], [10], False),
        ("in order for each home", [other_home, last], [10, 20], False),
        ("late", [late], [11, 20], True),
    ]:
        batch_file = Path(folder(change_requests=requests), "change_requests.parquet")
        (landing_dir / f"{name}.parquet").write_bytes(batch_file.read_bytes())
        feed = read_feed(spark, str(landing_dir), "change_requests", files_per_batch=1)
        start_listing_guard(feed, warehouse).awaitTermination()
        available_df = warehouse.database()["listings"].filter("status = 'available'")
        assert_rows(available_df.select("listing_id"), zip(expected_ids))
        assert (LISTING_REQUESTS in accessed_tables) == should_read_log

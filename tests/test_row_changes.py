"""Tests for generic inserts, updates, deletes and change validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthlake import create_tables
from hearthlake.changes.audit import audit_sales
from hearthlake.changes.deletes import delete_where, truncate_table
from hearthlake.changes.homes import discount_price_band
from hearthlake.changes.listings import purge_stale_listings
from hearthlake.changes.neighborhoods import backfill_neighborhoods
from hearthlake.changes.rows import (
    add_column,
    apply_with_validation,
    insert_rows,
    update_where,
)
from hearthlake.changes.sales import record_sales
from hearthlake.errors import DataError
from tests.support import assert_rows, log, rows


def test_insert_generates_missing_ids_above_max_id(database):
    db = database(agents=[(3, "Ada")])
    db = db.apply(
        insert_rows(db, "agents", [{"name": "Bo"}, {"agent_id": 9, "name": "Cy"}])
    )
    assert_rows(
        db["agents"].select("agent_id", "name"), [(3, "Ada"), (9, "Cy"), (10, "Bo")]
    )
    with pytest.raises(ValueError, match="no column nmae"):
        insert_rows(db, "agents", [{"nmae": "Di"}])


def test_sale_insert_creates_audit_row(spark):
    db = create_tables(spark)
    db = db.apply(
        insert_rows(db, "sale_transactions", [{"property_id": 950}, {"amount": 1.0}])
    )
    assert_rows(
        db["transaction_audit"].select("id", "tx_id", "note"),
        [
            (1, 1, "Sale recorded for property 950"),
            (2, 2, "Sale recorded for property "),
        ],
    )


def test_update_assignments_read_pre_update_values(database):
    db = database(homes=[(1, "", 1.0, 2, 3), (2, "", None, 4, 5)])
    swap = {"bedrooms": F.col("bathrooms"), "bathrooms": F.col("bedrooms")}
    db = db.apply(update_where(db, "homes", F.col("price") > 0, swap))
    assert_rows(db["homes"].select("bedrooms", "bathrooms"), [(3, 2), (4, 5)])


def test_discount_bounds_are_inclusive(database):
    prices = [399999.99, 400000.0, 600000.0, 600000.01, None]
    db = database(
        homes=[
            {"property_id": i, "price": p, "neighborhood_id": 12}
            for i, p in enumerate(prices)
        ]
    )
    prices_df = db.apply(discount_price_band(db))["homes"].select(
        "property_id", "price"
    )
    assert_rows(prices_df, enumerate([399999.99, 388000.0, 582000.0, 600000.01, None]))


def test_purge_cutoff_is_clamped_to_month_end(database):
    days = [date(2024, 2, 28), date(2024, 2, 29), None]
    db = database(
        listings=[(i, 1, day, "sold") for i, day in enumerate(days)] + [(3, 1, days[0])]
    )
    purged_db = db.apply(purge_stale_listings(db, as_of=date(2025, 8, 31)))
    assert_rows(purged_db["listings"].select("listing_id"), [(1,), (2,), (3,)])


def test_delete_applies_foreign_key_actions_and_preserves_id_counters(database):
    db = database(
        homes=[(1,), (2,)], sellers=[(1, "", "", 2)], sale_transactions=[(8, None, 2)]
    )
    db = db.apply(audit_sales(db))
    db = db.apply(delete_where(db, "homes", F.col("property_id") == 2))
    assert rows(db["sellers"], "seller_id", "property_id") == [(1, None)]
    assert db["sale_transactions"].isEmpty()
    assert rows(db["transaction_audit"], "tx_id") == [(8,)]
    assert db.last_ids("homes", "sale_transactions") == {
        "homes": 2,
        "sale_transactions": 8,
    }


def test_reset_preserves_audit_trail_and_id_counter(spark, database):
    db = database(sale_transactions=[(8,), (9,)])
    db = db.apply(audit_sales(db))
    reset_db = create_tables(spark, previous=db)
    assert (
        reset_db["sale_transactions"].isEmpty()
        and reset_db["transaction_audit"].count() == 2
    )
    truncated_db = db.apply(truncate_table(db, "transaction_audit"))
    assert create_tables(spark, previous=truncated_db).last_id("transaction_audit") == 2


def test_added_foreign_key_is_set_to_null_on_delete(database):
    db = database(agents=[(1,)], buyers=[(1,)])
    db = db.apply(add_column(db, "buyers", "adviser_id", "bigint", parent="agents"))
    db = db.apply(update_where(db, "buyers", F.lit(True), {"adviser_id": F.lit(1)}))
    assert rows(db["buyers"], "adviser_id") == [(1,)]
    assert rows(db.apply(truncate_table(db, "agents"))["buyers"], "adviser_id") == [
        (None,)
    ]


def test_backfill_adds_missing_column_and_is_idempotent(database):
    names = ["Oak Park", "North Oak Park", "A_B", "", None]
    addresses = ["1 NORTH OAK PARK", "2 oak parkway", "a-b", "elsewhere", None]
    db = database(neighborhoods=enumerate(names), homes=enumerate(addresses))
    db = db.with_tables(homes=db["homes"].drop("neighborhood_id"))
    db = db.apply(backfill_neighborhoods(db))
    assert_rows(
        db["homes"].select("property_id", "neighborhood_id"),
        enumerate([1, 0, 2, 3, None]),
    )
    assert backfill_neighborhoods(db).outcomes.isEmpty()


def test_validated_change_is_atomic(database):
    db = database(homes=[(1,), (2,)], listings=[(1, 99, None, "Dirty but old")])
    listing = {"property_id": 1, "status": "available"}
    db = apply_with_validation(db, insert_rows(db, "listings", [listing])).db
    assert db["listings"].count() == 2

    invalid_listing = {"listing_id": 1, "property_id": 5, "status": "pending"}
    change = insert_rows(
        db, "listings", [listing, listing | {"property_id": 2}, invalid_listing]
    )
    with pytest.raises(DataError):
        apply_with_validation(db, change)
    result = apply_with_validation(db, change, on_error="reject")
    assert result.db["listings"].count() == 2
    assert sorted(rows(result.errors, "reasons")) == [
        (["duplicate_key", "bad_status", "unknown_property_id"],),
        (["second_active"],),
    ]


def test_rejected_requests_fail_batch_only_in_strict_mode(database):
    requests = log(("sale", {"property_id": 1}), ("sale", {"property_id": 2}))
    db = database(homes=[(1,)], change_requests=requests)
    change = record_sales(db)
    with pytest.raises(DataError, match="unknown_property"):
        apply_with_validation(db, change)
    result = apply_with_validation(db, change, on_error="reject")
    assert result.db["sale_transactions"].count() == result.errors.count() == 1

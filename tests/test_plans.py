"""Tests for multi-step pipelines: output correctness, resuming after interruption and reruns."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from hearthlake import Warehouse, open_database
from hearthlake.changes.audit import audit_sales
from hearthlake.errors import DataError
from hearthlake.plans import business_cycle, load, report_suite, year_end
from hearthlake.schema import DOMAINS, FOREIGN_KEYS
from tests.markets import generate_market
from tests.one_by_one import Office
from tests.support import (
    SQL_FILES,
    assert_rows,
    connect_duckdb,
    interrupted_at,
    rows,
    collect_stage_metrics,
)


def compute_expected_load(market: dict) -> tuple[dict, list]:
    """Return the expected valid rows for each table and the expected load summary."""
    loaded, summary = {}, []
    for name, table in load.CSV_TABLES.items():
        distinct_rows = {
            tuple(row[column] for column in table.columns) for row in market[name]
        }
        records = [dict(zip(table.columns, values)) for values in distinct_rows]
        valid = [
            row
            for row in records
            if all(row[column] is not None for column in table.key)
        ]
        for columns in [table.key, *([column] for column in table.unique)]:
            key_counts = Counter(tuple(row[c] for c in columns) for row in records)
            del key_counts[(None,)]
            valid = [
                row for row in valid if key_counts[tuple(row[c] for c in columns)] <= 1
            ]
        for rule in (rule for rule in DOMAINS if rule.table == name):
            valid = [row for row in valid if row[rule.column] in (None, *rule.allowed)]
        for fk in (fk for fk in FOREIGN_KEYS if fk.table == name):
            parent_keys = [
                None,
                *(next(iter(row.values())) for row in loaded[fk.parent]),
            ]
            valid = [row for row in valid if row.get(fk.column) in parent_keys]
        loaded[name], cells = valid, [value for row in valid for value in row.values()]
        chars = sum(len(value) for value in cells if isinstance(value, str))
        next_id = max((row[table.key[0]] for row in valid), default=0) + 1
        stats = (
            len(market[name]),
            len(valid),
            len(records) - len(valid),
            cells.count(None),
            chars,
        )
        summary.append((name, *stats, None if name == "favorites" else next_id))
    return loaded, summary


def test_load_keeps_valid_rows_and_quarantines_invalid_rows(spark, folder, out):
    market = generate_market(9)
    loaded, summary = compute_expected_load(market)
    assert_rows(load.load_database(spark, folder(**market), out), summary)
    db = open_database(spark, out)
    for name, _, _, quarantined, *_ in summary:
        assert_rows(db[name], loaded[name])
        assert (
            db[f"quarantined_{name}"].filter("size(reasons) > 0").count() == quarantined
        )


def test_load_records_quarantine_reasons_per_table(spark, folder, out, at_scale):
    source = folder(
        buyers=[(1, "Ada"), (1, "Ada"), (2, "Bo"), (2, None), (None, "Cy")],
        homes=[(1, ""), (2, None)],
        listings=[(1, 1), (9, 3), (5, 1), (5, 2), (2, None)],
        favorites=[(1, 2), (1, 2), (2, 1), (3, 3), (None, 1), (None, 1), (1, None)],
    )
    summary = load.load_database(spark, source, out)
    assert_rows(
        summary.filter("rows_read > 0"),
        [
            ("buyers", 5, 1, 3, 3, 3, 2),
            ("homes", 2, 2, 0, 11, 0, 3),
            ("listings", 5, 2, 3, 5, 0, 3),
            ("favorites", 7, 1, 4, 0, 0, None),
        ],
    )
    assert_rows(
        summary.filter("table_name = 'schools'"), [("schools", 0, 0, 0, 0, 0, 1)]
    )
    db = open_database(spark, out)
    assert_rows(db["favorites"], [(1, 2)])
    assert_rows(db.ids("listings"), [(1,), (2,)])
    assert_rows(
        db["quarantined_listings"].select("listing_id", "reasons"),
        [(5, ["duplicate_key"]), (5, ["duplicate_key"]), (9, ["unknown_property_id"])],
    )
    assert_rows(
        db["quarantined_favorites"].drop("malformed_record"),
        [
            (2, 1, ["unknown_buyer_id"]),
            (3, 3, ["unknown_buyer_id", "unknown_property_id"]),
            (None, 1, ["null_key"]),
            (1, None, ["null_key"]),
        ],
    )


def test_load_scans_parent_table_once_for_all_child_tables(
    spark, folder, out, tmp_path
):
    homes = [(property_id,) for property_id in range(1000)]
    csv_dir = str(tmp_path / "csv")
    children = {
        name: [{"property_id": 1}] for name in ("listings", "mortgages", "inspections")
    }
    load.export_csv(open_database(spark, folder(homes=homes, **children)), csv_dir)
    stages = collect_stage_metrics(spark, lambda: load.load_csv(spark, csv_dir, out))
    # Six scans of homes: CSV read, key check, agent check, validation, write and parent key lookup.
    assert sum(stage.inputRecords() for stage in stages) < 7 * len(homes)


def test_malformed_records_are_quarantined_or_fail_strict_load(
    spark, folder, out, tmp_path
):
    Warehouse(spark, out, folder(sale_transactions=[(7,)])).run("audit", audit_sales)
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, table in load.CSV_TABLES.items():
        (csv_dir / f"{name}.csv").write_text(",".join(table.columns) + "\n")
    # Synthetic test records; the last three are intentionally malformed.
    lines = [
        "other,header,names,here",
        '1,"A, ""B""",5,',
        '2,"",,',
        "3,C,x,",
        "4,D",
        "5,E,1,,9",
    ]
    (csv_dir / "schools.csv").write_bytes("\r\n".join(lines).encode())

    with pytest.raises(DataError, match="schools.csv"):
        load.load_csv(spark, str(csv_dir), out, strict=True)
    assert open_database(spark, out)["sale_transactions"].count() == 1

    load.load_csv(spark, str(csv_dir), out)
    db = open_database(spark, out)
    assert_rows(db["schools"], [(1, 'A, "B"', 5, None), (2, "", None, None)])
    assert rows(db["quarantined_schools"], "reasons") == [(["malformed"],)] * 3
    assert db["sale_transactions"].isEmpty() and rows(
        db["transaction_audit"], "tx_id"
    ) == [(7,)]
    assert db.counters["schools"] == 2


def discount(tables: dict) -> int:
    eligible_homes = [
        home
        for home in tables["homes"]
        if home["neighborhood_id"] == 12 and 400000 <= (home["price"] or 0) <= 600000
    ]
    for home in eligible_homes:
        home["price"] *= 0.97
    return len(eligible_homes)


def purge(tables: dict) -> int:
    listings = tables["listings"]
    tables["listings"] = [
        row
        for row in listings
        if not (
            row["status"] == "sold"
            and (row["listing_date"] or date.max) < date(2023, 12, 19)
        )
    ]
    return len(listings) - len(tables["listings"])


def test_report_suite_resumes_without_reapplying_discount(spark, folder, out):
    market = generate_market(10)
    market["homes"][0] |= {"neighborhood_id": 12, "price": 500000.0}
    data_dir = folder(**market)
    with interrupted_at("purge_stale_listings"):
        report_suite.run_report_suite(spark, data_dir, out)
    assert not Path(out, "reports").exists()
    result = report_suite.run_report_suite(spark, data_dir, out)

    market["neighborhoods"].append(report_suite.NEW_NEIGHBORHOOD)
    counts = [1, discount(market), purge(market)]
    conn = connect_duckdb(folder(**market))
    for name in """
        top_family_homes expensive_neighborhoods neighborhood_price_rank high_budget_buyers
        undervalued_homes priciest_per_neighborhood most_favorited idle_agents open_leads
        monthly_sales_growth mortgage_history
    """.split():
        counts.append(len(conn.execute(SQL_FILES[name].read_text()).fetchall()))
    assert_rows(
        result, [(f"query{i:02d}", count) for i, count in enumerate(counts, start=1)]
    )
    for name in ("neighborhoods", "homes", "listings"):
        assert_rows(open_database(spark, out)[name], market[name])


def test_business_cycle_resumes_and_matches_sequential_reference(spark, folder, out):
    market = generate_market(11)
    data_dir = folder(**market)
    oracle = Office(market)
    with interrupted_at("record_sales"):
        business_cycle.run_business_cycle(spark, data_dir, out)
    result = business_cycle.run_business_cycle(spark, data_dir, out)

    def backfill(tables):
        for home in tables["homes"]:
            home["neighborhood_id"] = (
                oracle.detect(home["address"]) or home["neighborhood_id"]
            )

    table_names = [
        "agents",
        "homes",
        "listings",
        "sale_transactions",
        "mortgages",
        "transaction_audit",
    ]
    stages = [len, backfill, "financed_sale", discount, purge]
    stages += ["put_listing", "sale", "add_property", "reassign_agent"]
    expected = []
    for i, stage in enumerate(stages):
        oracle.serve(stage) if isinstance(stage, str) else stage(oracle.tables)
        homes = oracle.tables["homes"]
        nulls = [
            sum(home[c] is None for home in homes)
            for c in ("neighborhood_id", "agent_id")
        ]
        active = len(oracle.find("listings", status="available"))
        expected.append(
            (i, *(len(oracle.tables[name]) for name in table_names), active, *nulls)
        )
    assert_rows(result, expected)
    db = open_database(spark, out)
    for name in table_names[:-1]:
        assert_rows(db[name], oracle.tables[name])
    assert_rows(
        db["rejected_requests"].select("request_seq", "reason"), oracle.rejected
    )


def test_sales_ledger_export_is_idempotent(spark, folder, out):
    data_dir = folder(**generate_market(12))
    first_export = rows(year_end.export_sales_ledger(spark, data_dir, out))
    assert len(first_export) == 20
    assert_rows(year_end.export_sales_ledger(spark, data_dir, out), first_export)

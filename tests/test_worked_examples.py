"""Test jobs against hand-computed results on small tables: boundary values, nulls, duplicates and ties."""

from datetime import date, datetime

import pytest

from hearthlake.jobs.catalog import JOBS
from hearthlake.schema import TABLES
from tests.support import assert_rows, log

OPEN, SOLD = "available", "sold"
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
APR = date(2025, 4, 1)
TODAY = date(2025, 6, 19)


def make_home(
    property_id, price=None, agent=None, place=None, address=None, bedrooms=None
) -> tuple:
    return property_id, address, price, bedrooms, None, None, agent, place


def make_buyer(buyer_id, budget=None, place=None, email=None) -> tuple:
    return buyer_id, f"B{buyer_id}", email, budget, place


def make_sale_request(
    buyer_id=None, property_id=None, kind="sale", **extra_fields
) -> tuple:
    return kind, {"buyer_id": buyer_id, "property_id": property_id, **extra_fields}


def make_reassignment_request(agent_id, new_agent_id) -> tuple:
    return "reassign_agent", {"agent_id": agent_id, "new_agent_id": new_agent_id}


FAVORITES_MARKET = {
    "homes": [make_home(1), make_home(2), make_home(3), make_home(4)],
    "favorites": [
        (7, 3),
        (7, 3),
        (8, 3),
        (None, 1),
        (7, 2),
        (9, 4),
        (7, 99),
        (7, None),
    ],
}
LISTINGS_MARKET = {
    "homes": [make_home(1), make_home(2), make_home(3), make_home(4)],
    "listings": [
        (1, 1, JAN, OPEN),
        (2, 1, FEB, OPEN),
        (3, 2, JAN, "Available"),
        (4, 2, JAN, None),
        (5, 4, JAN, OPEN),
        (6, None, JAN, OPEN),
    ],
}
OFFERS_MARKET = {
    "homes": [
        make_home(1, 100.0),
        make_home(2, 200.0),
        make_home(3, 50.0),
        make_home(4),
    ],
    "listings": [
        (listing_id, property_id, JAN, OPEN)
        for listing_id, property_id in [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]
    ],
    "sale_transactions": [(1, None, 3)],
    "buyers": [
        make_buyer(1, 99.99),
        make_buyer(2, 100.0),
        make_buyer(3, 500.0),
        make_buyer(4),
    ],
}
REASSIGNMENTS_MARKET = {
    "agents": [(1,), (2,)],
    "homes": [
        make_home(1, agent=1),
        make_home(2, agent=2),
        make_home(3, agent=2),
        make_home(4, agent=9),
        make_home(5),
    ],
    "listings": LISTINGS_MARKET["listings"],
    "change_requests": log(
        make_reassignment_request(1, 2),
        make_reassignment_request(9, 9),
        make_reassignment_request(None, None),
    )
    * 2,
}
ADDRESSES_MARKET = {
    "neighborhoods": [(5, "Oak")],
    "homes": [
        make_home(1, 9.0, place=5, address="1 Elm"),
        make_home(2, address="1 elm"),
    ],
    "listings": [(1, 1, JAN, SOLD), (2, 2, FEB, OPEN)],
    "change_requests": log(
        *[("add_property", {"address": "1 Elm"})] * 2, ("add_property", {})
    ),
}
TWO_YEAR_SALES = [
    (3, 1, 7, 1.0, date(2024, 12, 31)),
    (1, 2, 8, 2.0, JAN),
    (2,),
    (5, 1, 9, 3.0, FEB),
]

# Each key is a job name, followed by any job options, separated by spaces.
EXAMPLES = {
    "high_budget_buyers": (
        {
            "homes": [
                make_home(1, 0.0),
                make_home(2, 0.1),
                make_home(3, 0.2),
                make_home(4),
            ],
            "buyers": [
                make_buyer(1, 0.1),
                make_buyer(2, 0.11),
                make_buyer(3),
                make_buyer(4, 1e25),
            ],
        },
        [(2, "B2", 0.11), (4, "B4", 1e25)],
    ),
    "most_favorited n=2": (FAVORITES_MARKET, [(3, None, 2), (2, None, 1)]),
    "favorite_ranking": (
        FAVORITES_MARKET,
        [(3, None, 2, 1), (2, None, 1, 2), (4, None, 1, 3), (1, None, 0, 4)],
    ),
    "stream_favorite_counts": (
        FAVORITES_MARKET,
        [(3, None, 2), (2, None, 1), (4, None, 1)],
    ),
    "open_leads": (
        {
            "buyers": [make_buyer(1), make_buyer(2), make_buyer(3)],
            "inspections": [(1, None, 1), (1, None, 1), (2, 5, 2), (3, 5, 9)],
            "sale_transactions": [(1, 2), (2, None, 5)],
        },
        [(1, "B1")],
    ),
    "stream_open_leads": (
        {
            "buyers": [make_buyer(1), make_buyer(2)],
            "inspections": [(1, 5, 1, FEB), (2, 5, 2, JAN), (3, 6, 1), (1, 5, 1, FEB)],
            "sale_transactions": [(1, 2)],
        },
        [(1, "B1", 2, FEB)],
    ),
    "multi_mortgage_properties": (
        {
            "mortgages": [
                (mortgage_id, 1, property_id)
                for mortgage_id, property_id in enumerate(
                    [1, 2, 2, None, None, 3, 3, 3]
                )
            ]
        },
        [(3, 3), (2, 2), (None, 2)],
    ),
    "recent_large_sales": (
        {
            "sale_transactions": [
                (1, None, 1, 400000.01, date(2025, 5, 20)),
                (2, 1, 1, 400000.0, TODAY),
                (3, 1, 1, 5e5, date(2025, 5, 19)),
                (4, 1, 1, 5e5, date(2026, 1, 1)),
                (5, 1, 1, 5e5),
            ]
        },
        [(1, None, 400000.01, date(2025, 5, 20)), (4, 1, 5e5, date(2026, 1, 1))],
    ),
    "affordable_listings": (
        OFFERS_MARKET,
        [(2, 100.0, 2, 1, 1, 100.0), (3, 500.0, 3, 3, 2, 200.0)],
    ),
    "affordable_listings buyer_id=3": (OFFERS_MARKET, [(3, 500.0, 3, 3, 2, 200.0)]),
    "affordable_listings buyer_id=4": (OFFERS_MARKET, []),
    "unlisted_properties": (LISTINGS_MARKET, [(2, 2), (3, 0)]),
    "inventory_counts": (LISTINGS_MARKET, [(4, 6)]),
    "active_listing_count": (
        LISTINGS_MARKET,
        [(1, 2, True), (2, 0, False), (3, 0, False), (4, 1, False)],
    ),
    "active_listing_count property_id=1": (LISTINGS_MARKET, [(1, 2, True)]),
    "relist_unlisted_properties": (
        LISTINGS_MARKET,
        [(2, 7, TODAY, OPEN, 1), (3, 8, TODAY, OPEN, 1)],
    ),
    "handover_check": (
        REASSIGNMENTS_MARKET,
        [(1, 1, 2, 2), (2, 0, 1, 1), (3, 0, 0, 0)],
    ),
    "handover_check agent_id=1 new_agent_id=2": (
        REASSIGNMENTS_MARKET,
        [(None, 1, 2, 2)],
    ),
    "agent_portfolio n=1": (
        REASSIGNMENTS_MARKET,
        [make_home(1, agent=1), make_home(2, agent=2), make_home(4, agent=9)],
    ),
    "agent_portfolio agent_id=2": (
        REASSIGNMENTS_MARKET,
        [make_home(2, agent=2), make_home(3, agent=2)],
    ),
    "property_by_address": (
        ADDRESSES_MARKET,
        [(1, "1 Elm", 1, 9.0, None, None, "Oak", SOLD, JAN)],
    ),
    "check_primary_keys": (
        {
            "sellers": [(1, "A"), (1, "A"), (1, "B"), (2, "C"), (None, "D")],
            "favorites": [(1, 2), (1, 2), (1, 3), (None, 3)],
        },
        [
            ("sellers", 1, None, "duplicate_key", 3, 2),
            ("sellers", None, None, "null_key", 1, 1),
            ("favorites", 1, 2, "duplicate_key", 2, 1),
            ("favorites", None, 3, "null_key", 1, 1),
        ],
    ),
    "check_unique": (
        {
            "agents": [
                (1, "", "a"),
                (2, "", "A"),
                (3, "", ""),
                (4, "", ""),
                (5,),
                (6,),
            ],
            "sellers": [(1, "", "a", 7), (1, "", "a", 7), (2, "", "b", 7)],
        },
        [("agents", "email", "", 2), ("sellers", "property_id", "7", 2)],
    ),
    "check_domains": (
        {
            "neighborhoods": [(1, "", 0), (2, "", 1), (3, "", 10), (4,)],
            "schools": [(None, "", 11)] * 2,
            "listings": LISTINGS_MARKET["listings"],
        },
        [
            ("neighborhoods", "school_rating", 1, "0", 1),
            ("schools", "rating", None, "11", 2),
            ("listings", "status", 3, "Available", 1),
        ],
    ),
    "check_foreign_keys": (
        {
            "homes": [make_home(1, agent=4)],
            "favorites": [(None, 1), (None, 2), (None, 2)],
        },
        [
            ("homes", "agent_id", 4, "agents", 1),
            ("favorites", "property_id", 2, "homes", 2),
        ],
    ),
    "assign_missing_ids": (
        {
            "sellers": [
                (7, "A"),
                (None, "b", None, 1),
                (None, "Z", None, 1),
                *[(None, "C")] * 2,
            ]
        },
        [
            (7, "A", None, None, False),
            (8, "Z", None, 1, True),
            (9, "b", None, 1, True),
            (10, "C", None, None, True),
        ],
    ),
    "commit_sale_batches": (
        {
            "homes": [make_home(1)],
            "change_requests": log(
                make_sale_request(None, 1, amount=5.0),
                make_sale_request(kind="financed_sale"),
                make_sale_request(None, 1, amount=1.0, batch_id=2),
                make_sale_request(8, 1, batch_id=2),
            )
            * 2,
        },
        [(1, 2, 0, None, True, 2, 5.0), (2, 2, 1, 4, False, 0, None)],
    ),
    "latest_audit_after_truncate": (
        {"sale_transactions": TWO_YEAR_SALES},
        [
            (4, 5, "Sale recorded for property 9", datetime(2025, 6, 19), 3),
            (3, 2, "Sale recorded for property ", datetime(2025, 6, 19), 3),
        ],
    ),
    "export_sales_ledger": (
        {
            "sale_transactions": TWO_YEAR_SALES[:3],
            "buyers": [(1, "")],
            "homes": [(8, 'a, "b"\nc')],
        },
        [
            (3, date(2024, 12, 31), 1.0, "", None),
            (1, JAN, 2.0, None, 'a, "b"\nc'),
            (2, None, None, None, None),
        ],
    ),
    "stream_monthly_sales": (
        {"sale_transactions": TWO_YEAR_SALES},
        [
            (date(2024, 12, 1), 1, 1.0, None, None),
            (JAN, 1, 2.0, 1.0, 100.0),
            (FEB, 1, 3.0, 2.0, 50.0),
            (None, 1, None, 3.0, None),
        ],
    ),
    "stream_request_volume": (
        {
            "change_requests": log(
                *[make_sale_request(amount=1.0)] * 60, make_reassignment_request(1, 2)
            )
            * 2
        },
        [
            (datetime(2025, 6, 19, 20), "sale", 59, 59.0, 1, 59),
            (datetime(2025, 6, 19, 21), "sale", 1, 1.0, 60, 60),
            (datetime(2025, 6, 19, 21), "reassign_agent", 1, None, 61, 61),
        ],
    ),
    "mortgage_balances": (
        {
            "mortgages": [
                (1, 1, 1, 1200.0, 0.0, 1),
                (2, 1, 1, 4095.0, 1200.0, 1),
                (3, 2, 2, 1200.0, 0.0, 1),
                (4, 3, 3, 1200.0, 0.0, 1),
                (5, 1, 1, 1200.0, 0.0, 0),
            ],
            "sale_transactions": [
                (1, 1, 1, 1.0, date(2025, 1, 31)),
                (2, 1, 1, 1.0, APR),
                (3, 2, 2, 1.0, date(2020, 1, 1)),
            ],
        },
        [
            (1, 100.0, date(2025, 1, 31), 5, 700.0),
            (2, 4096.0, date(2025, 1, 31), 5, 4064.0),
            (3, 100.0, date(2020, 1, 1), 12, 0.0),
            (4, 100.0, None, None, None),
        ],
    ),
    "days_on_market": (
        {
            "homes": [make_home(1, 200.0), make_home(2, 0.0)],
            "listings": [(3, 1, JAN), (2, 1, JAN), (1, 1, APR), (4, 2, APR)],
            "sale_transactions": [
                (1, 1, 1, 150.0, FEB),
                (2, 1, 1, None, APR),
                (3, 1, 2, 5.0, FEB),
            ],
        },
        [(1, 2, 31, 0.75), (2, 1, 0, None), (3, None, None, None)],
    ),
    "neighborhood_scorecard": (
        {
            "neighborhoods": [(1,), (2,)],
            "homes": [
                make_home(1, 100.0, place=1),
                make_home(2, 1.0, place=1),
                make_home(4, 300.0, place=1),
            ],
            "listings": LISTINGS_MARKET["listings"],
            "buyers": [
                make_buyer(1, 100.0, 1),
                make_buyer(2, 99.0, 1),
                make_buyer(3, None, 1),
                make_buyer(4, 9.0, 2),
            ],
            "schools": [(1, "", 4, 1), (1, "", 4, 1), (2, "", 7, 1), (3, "", 11, 1)],
        },
        [(1, 3, 2, 200.0, 3, 1, 3, 5.5), (2, 0, 0, None, 1, 0, 0, None)],
    ),
    "buyer_funnel": (
        {
            "homes": [make_home(1, place=5), make_home(2), make_home(3, place=6)],
            "favorites": [(1, 1), (1, 1), (3, 1), (1, 2), (None, 3)],
            "inspections": [(1, 1, 1, FEB), (2, 1, 2, FEB)],
            "sale_transactions": [(1, 1, 1, 1.0, FEB), (2, 2, 1, 1.0, JAN)],
        },
        [(5, 2, 2, 1, 2, 1), (None, 1, 0, 0, 0, 0)],
    ),
    "agency_league": (
        {
            "agents": [
                (1, "", "", "", "X"),
                (2, "", "", "", "X"),
                (3, "", "", "", "x"),
                (4,),
            ],
            "homes": [
                make_home(1, agent=2),
                make_home(2, agent=1),
                make_home(3, agent=3),
            ],
            "listings": LISTINGS_MARKET["listings"],
            "sale_transactions": [
                (1, 1, 1, 0.2),
                (2, 1, 2, 0.1),
                (3, 1, 2),
                (4, 1, 3, 0.3),
            ],
        },
        [
            ("X", 2, 1, 2, 3, 0.3, 2, 1),
            ("x", 1, 1, 1, 1, 0.3, 3, 1),
            (None, 1, 1, 0, 0, 0.0, 4, 3),
        ],
    ),
    "close_sold_listings": (
        {
            "listings": [*LISTINGS_MARKET["listings"], (7, 1, None, OPEN)],
            "sale_transactions": [
                (1, 1, 1, 1.0, JAN),
                (2, 1, 1, 1.0, TODAY),
                (3, 1, 2, 1.0, FEB),
                (4, 1, 4, 1.0, date(2025, 6, 20)),
            ],
        },
        [(1, 1, JAN, SOLD, JAN), (2, 1, FEB, SOLD, TODAY)],
    ),
    "neighborhood_sales_growth": (
        {
            "homes": [make_home(1, place=1), make_home(2, place=2), make_home(3)],
            "sale_transactions": [
                (1, 1, 1, 300.0, JAN),
                (2, 1, 1, 500.0, date(2025, 1, 31)),
                (3, 1, 1, 799.0, APR),
                (4, 1, 2, 800.0, JAN),
                (5, 1, 3, 900.0, JAN),
            ],
        },
        [
            (1, JAN, 2, 800.0, None, None, 1),
            (2, JAN, 1, 800.0, None, None, 1),
            (1, APR, 1, 799.0, 800.0, -0.13, 1),
        ],
    ),
    "competing_buyer_groups": (
        {
            "listings": [*LISTINGS_MARKET["listings"], (7, 9, JAN, OPEN)],
            "inspections": [(1, 1, 5), (2, 1, 6), (3, 4, 6), (4, 4, 3)]
            + [(5, 2, 3), (6, 2, 8), (7, 9, 8)],
        },
        [(3, 3, 3, 2), (5, 3, 3, 2), (6, 3, 3, 2), (8, 8, 1, 1)],
    ),
    "duplicate_sales": (
        {
            "sale_transactions": [
                (2, 1, 1, 5.0, JAN),
                (1, 1, 1, 6.0, date(2025, 1, 8)),
                (3, 1, 1, 5.0, date(2025, 1, 16)),
                (4, None, 1, 5.0, JAN),
                (5, None, 1, 5.0, JAN),
            ]
        },
        [(1, 2, 1, 1, 6.0, date(2025, 1, 8))],
    ),
    "sale_request_warnings": (
        OFFERS_MARKET
        | {
            "change_requests": log(
                make_sale_request(2, 1),
                make_sale_request(1, 1),
                make_sale_request(4, 3),
                make_sale_request(),
            )
        },
        [
            (1, 2, 1, False, False, False, False),
            (2, 1, 1, False, False, True, True),
            (3, 4, 3, False, True, False, False),
            (4, None, None, True, False, False, False),
        ],
    ),
    "ambiguous_addresses": (
        {
            "neighborhoods": [(1, "Oak"), (2, "Oak Park"), (3, "E_m")],
            "homes": enumerate(["OAK PARK", "oak oak", "cloak, elm", "Ash", None]),
        },
        [(0, 2, 1, 2), (2, 2, 1, 3), (3, 0, None, None), (4, 0, None, None)],
    ),
    "family_homes_extract": (
        {
            "homes": [
                make_home(1, bedrooms=3),
                make_home(2, 5.0, bedrooms=2),
                make_home(3, 5.0),
            ]
        },
        [(1, None, None, None, None)],
    ),
    "report_extracts": (
        LISTINGS_MARKET | FAVORITES_MARKET,
        [
            ("good_schools", 0, 0, 0, 0),
            ("neighborhood_prices", 4, 0, 4, 0),
            ("agent_homes", 4, 0, 4, 0),
            ("available_listings", 4, 2, 1, 2),
            ("property_favorites", 8, 5, 1, 3),
            ("large_sales", 0, 0, 0, 0),
        ],
    ),
    "parse_property_csv": (
        {
            "change_requests": log(
                *(
                    ("import_property", {"csv_line": line})
                    for line in [
                        '1,"",.5, +2 ,,5.,',
                        "2,a,.,,,,",
                        ",a,1,,,,",
                        '3,"a,1,,,,',
                    ]
                )
            )
        },
        [
            (1, None, 1, "", 0.5, 2, None, 5.0, None),
            (2, "bad_number", *[None] * 7),
            (3, "null_id", *[None] * 7),
            (4, "malformed", *[None] * 7),
        ],
    ),
    "update_parent_keys": (
        {
            "agents": [(3,), (7,)],
            "homes": [make_home(1, agent=3), make_home(2, agent=8)],
            "favorites": [(None, 1), (None, 1)],
            "sellers": [(None, "", "", 1)],
        },
        [
            ("agents", 3, 1, "still_referenced", 3),
            ("agents", 7, 0, "updated", 12),
            ("homes", 1, 3, "still_referenced", 1),
            ("homes", 2, 0, "updated", 4),
        ],
    ),
    "merge_duplicate_buyers": (
        {
            "buyers": [
                make_buyer(buyer_id, email=email)
                for buyer_id, email in enumerate([None, None, "É", " é", "é ", " ", ""])
            ],
            "inspections": [(1, 1, 3)] * 2,
            "mortgages": [(1, 4)],
            "sale_transactions": [(1, 2), (2, 4)],
            "favorites": [(2, 1), (3, 1), (3, 2), (3, 2), (3, None), (4, 2), (4, 3)],
        },
        [(3, 2, 2, 0, 0, 1, 3), (4, 2, 0, 1, 1, 1, 1)],
    ),
}

# These reports cover all tables, but expected rows are defined only for the listings table.
RELISTED_MARKET = {
    "listings": [(1, 1, JAN, OPEN), (2, 1, JAN, OPEN), (7, 2, JAN, None)]
}
EXPECTED_LISTING_ROWS = {
    "next_ids": [("listing_id", 8)],
    "check_dependencies": [
        ("listing_id", 3, 0, 0, True, True),
        ("property_id,listing_date", 2, 1, 1, False, False),
    ],
    "discover_dependencies": [
        *(
            ("listing_id", dependent, 3, 0, False)
            for dependent in TABLES["listings"].columns[1:]
        ),
        *(
            (determinant, "listing_id", 2, 1, False)
            for determinant in ("property_id", "status")
        ),
        *(
            ("property_id", dependent, 2, 0, True)
            for dependent in ("listing_date", "status")
        ),
        *(
            ("status", dependent, 2, 0, True)
            for dependent in ("listing_date", "property_id")
        ),
        *(
            ("listing_date", dependent, 1, 1, False)
            for dependent in ("property_id", "status")
        ),
        ("listing_date", "listing_id", 1, 2, False),
    ],
}


@pytest.mark.parametrize("call", EXAMPLES)
def test_job_returns_expected_rows(spark, folder, together, call):
    def check(call):
        (job, *options), (tables, expected) = call.split(), EXAMPLES[call]
        options = {
            name: int(value)
            for name, value in (option.split("=") for option in options)
        }
        assert_rows(JOBS[job](spark, folder(**tables), **options), expected)

    together(check)


@pytest.mark.parametrize("job", EXPECTED_LISTING_ROWS)
def test_report_returns_expected_listing_rows(spark, folder, together, job):
    def check(job):
        report_df = JOBS[job](spark, folder(**RELISTED_MARKET)).filter(
            "table_name = 'listings'"
        )
        assert_rows(report_df.drop("table_name"), EXPECTED_LISTING_ROWS[job])

    together(check)


def test_looks_up_address_without_change_request(spark, folder):
    result_df = JOBS["property_by_address"](
        spark, folder(**ADDRESSES_MARKET), address="1 elm"
    )
    assert_rows(result_df.select("listing_id", "neighborhood"), [(2, None)])


def test_large_amounts_stay_exact_and_overflow_error_reports_value(spark, folder):
    lookup_tables = {"neighborhoods": [(1, "A"), (2, "B")]}
    homes = [
        make_home(1, 1e25, place=1),
        make_home(2, 9e26, place=1),
        make_home(3, 5.0, place=2),
    ]
    data_dir = folder(homes=homes, **lookup_tables)
    assert_rows(
        JOBS["undervalued_homes"](spark, data_dir).select("property_id"), [(1,)]
    )
    ranks_df = JOBS["neighborhood_price_rank"](spark, data_dir).select(
        "name", "price_rank"
    )
    assert_rows(ranks_df, [("A", 1), ("B", 2)])
    with pytest.raises(Exception, match="The price 1.0E30 is too large"):
        JOBS["undervalued_homes"](
            spark, folder(homes=[make_home(1, 1e30, place=1)])
        ).collect()

"""Test reports on handcrafted data: worked examples, boundary values, ties and nulls."""

from datetime import date

import pytest

from hearthlake.reports import (
    agents,
    buyers,
    homes,
    kpis,
    mortgages,
    neighborhoods,
    sales,
)
from tests.support import assert_rows, make_df, rows


def make_priced_homes(*prices_by_neighborhood: tuple) -> list[dict]:
    pairs = [
        (nbhd_id, price)
        for nbhd_id, *prices in prices_by_neighborhood
        for price in prices
    ]
    return [
        {
            "property_id": i,
            "neighborhood_id": nbhd_id,
            "price": price,
            "bedrooms": 3,
            "agent_id": 1,
        }
        for i, (nbhd_id, price) in enumerate(pairs, start=1)
    ]


def test_null_prices_sort_first_and_ties_break_by_lowest_id(database):
    db = database(
        agents=[(1, "Ada")],
        neighborhoods=[(1, "Good", 8), (2, "Fair", 7)],
        homes=make_priced_homes(
            (1, 5.0, 9.0, 9.0, None), (2, 99.0, 99.0), (None, 1.0, 2.0)
        ),
    )
    assert rows(homes.top_family_homes(db, n=3), "property_id") == [(4,), (2,), (3,)]
    assert rows(homes.priciest_per_neighborhood(db)) == [
        (4, 1, None),
        (5, 2, 99.0),
        (8, None, 2.0),
    ]


@pytest.mark.parametrize(
    "dearest_place", [1, 2], ids=["dearest qualify", "dearest do not"]
)
def test_top_family_homes_at_scale(database, at_scale, dearest_place):
    db = database(
        agents=[(1, "Ada")],
        neighborhoods=[(1, "Good", 8), (2, "Fair", 7)],
        homes=make_priced_homes(
            (1, None, *map(float, range(900))),
            (dearest_place, *map(float, range(1000))),
        ),
    )
    top_price = 999.0 if dearest_place == 1 else 899.0
    assert rows(homes.top_family_homes(db, n=3), "price") == [
        (None,),
        (top_price,),
        (top_price - 1,),
    ]


def test_same_name_neighborhoods_are_grouped_by_name_but_ranked_separately(database):
    db = database(
        neighborhoods=[
            (1, "Twin"),
            (2, "Twin"),
            (3, "Low"),
            (4, "Empty"),
            (5, "Unpriced"),
        ],
        homes=make_priced_homes(
            (1, 9.0), (2, 8.0, 10.0, None), (3, 5.0), (None, 99.0), (5, None)
        ),
    )
    assert rows(neighborhoods.expensive_neighborhoods(db, min_avg=5)) == [
        ("Twin", 4, 9.0)
    ]
    assert_rows(
        neighborhoods.neighborhood_price_rank(db),
        [
            (5, "Unpriced", None, 1),
            (1, "Twin", 9.0, 2),
            (2, "Twin", 9.0, 2),
            (3, "Low", 5.0, 4),
        ],
    )


def test_means_are_exact_and_rounded_only_once(database):
    db = database(
        neighborhoods=[(1, "Half"), (2, "Just under"), (3, "Tenths"), (4, "Negative")],
        homes=make_priced_homes(
            (1, 1.0, 1.01), (2, 1.005, 1.005, 1.004999), (3, 0.1, 0.1, 0.1), (4, -1.005)
        ),
    )
    assert rows(neighborhoods.expensive_neighborhoods(db, min_avg=-2), "avg_price") == [
        (1.01,),
        (1.0,),
        (0.1,),
        (-1.01,),
    ]
    ranks = neighborhoods.neighborhood_price_rank(db).select(
        "neighborhood_id", "price_rank"
    )
    assert_rows(ranks, [(1, 1), (2, 2), (3, 3), (4, 4)])
    assert_rows(homes.undervalued_homes(db).select("price"), [(1.0,), (1.004999,)])


def test_agent_with_mixed_listing_statuses_is_idle_only_in_non_strict_report(database):
    db = database(
        agents=[(1, "No homes"), (2, "All listed"), (3, "Mixed"), (4, "All sold")],
        homes=[{"property_id": i, "agent_id": a} for i, a in enumerate([2, 3, 3, 4])],
        listings=[
            (i, i, None, s) for i, s in enumerate(["available"] * 2 + ["sold"] * 2)
        ],
    )
    assert rows(agents.idle_agents(db), "agent_id") == [(1,), (3,), (4,)]
    assert rows(agents.idle_agents_strict(db), "agent_id") == [(1,), (4,)]


def test_sales_growth_skips_missing_months_and_is_null_after_zero_sales(database):
    amounts = [(1, 200.0), (2, 475.01), (5, 0.0), (6, 80.0), (None, 20.0)]
    db = database(
        sale_transactions=[
            (i, None, None, amount, month and date(2024, month, 15))
            for i, (month, amount) in enumerate(amounts)
        ]
    )
    assert rows(sales.monthly_sales_growth(db)) == [
        (date(2024, 1, 1), 200.0, None, None),
        (date(2024, 2, 1), 475.01, 200.0, 137.51),
        (date(2024, 5, 1), 0.0, 475.01, -100.0),
        (date(2024, 6, 1), 80.0, 0.0, None),
        (None, 20.0, 80.0, -75.0),
    ]


def test_mortgage_history_defaults_missing_sale_date_to_today(database):
    db = database(
        mortgages=[(1, 7, 950), (2, 8, 950), (3, 8, 1)],
        sale_transactions=[
            (5, 8, 950, 10.0, date(2020, 1, 1)),
            (6, 8, 950, 20.0, date(2030, 1, 1)),
        ],
    )
    history = mortgages.mortgage_history(db, property_id=950)
    assert_rows(
        history.select("history_no", "mortgage_id", "sale_price"),
        [(1, 2, 10.0), (2, 1, None), (3, 2, 20.0)],
    )


def test_mortgage_reconciliation_has_one_cent_tolerance(database):
    loans = [80.01, 80.010001, 79.99, 79.989999]
    db = database(
        sale_transactions=[(i, None, 1, 100.0) for i in range(4)],
        mortgages=[(i, None, 1, loan) for i, loan in enumerate(loans)],
    )
    findings = mortgages.reconcile_sales_mortgages(db).select("deal_id", "finding")
    assert_rows(findings, enumerate(["ok", "other_share", "ok", "other_share"]))


def test_shortlist_excludes_inspected_homes_and_other_neighborhoods(database):
    db = database(
        buyers=[(1, "Lead", None, 50.0, 1)],
        homes=make_priced_homes((1, 60.0, 50.0, 40.0, 30.0, 20.0), (2, 10.0)),
        listings=[(i, i, None, "available") for i in range(1, 7)],
        inspections=[(1, 3, 1), (2, 4, 1), (3, 1, 1)],
    )
    assert_rows(
        buyers.lead_shortlists(db), [(1, 1, 2, 50.0, 50.0), (1, 2, 5, 20.0, 50.0)]
    )


def test_lookups_accept_caller_supplied_keys(spark, database):
    db = database(homes=[(1, "1 Elm"), (2, "1 elm")], listings=[(7, 1), (8, 2)])
    matches = homes.property_by_address(
        db, make_df(spark, "address string", [("1 Elm",)] * 2)
    )
    assert rows(matches, "listing_id") == [(7,)]
    dossier = homes.property_dossier(db, make_df(spark, "property_id bigint", [(2,)]))
    assert rows(dossier, "record_type", "record_id") == [("listing", 8)]
    assert rows(homes.lookup(db, "homes", "property_id = 2", ["address"])) == [
        ("1 elm",)
    ]


@pytest.fixture
def dashboard(database):
    return database(
        agents=[(1, "Ada")],
        buyers=[(5, "Bo")],
        neighborhoods=[(12, "Hill", 7), (13, "Empty", 9)],
        homes=make_priced_homes((12, 100.0)),
        listings=[(1, 1, None, "available"), (2, 1, None, "sold")],
        sale_transactions=[(1, 5, 1, 100.0, date(2024, 1, 2)), (2, 5, 1, 300.0, None)],
        favorites=[(5, 1), (5, 1), (5, None)],
    )


def test_agent_kpis_with_and_without_join_fanout(dashboard):
    day = date(2024, 1, 2)
    assert rows(kpis.agent_kpis(dashboard)) == [(1, 2, 2, 4, 800.0, 200.0, day)]
    assert rows(kpis.agent_kpis_uninflated(dashboard)) == [
        (1, 1, 1, 1, 400.0, 200.0, day)
    ]


def test_metrics_for_requested_ids(spark, dashboard):
    stats = kpis.neighborhood_stats(dashboard)
    assert rows(kpis.get_metrics_for_ids(stats, 99)) == [
        (99, 0, None, None, None, None)
    ]
    metrics = kpis.get_metrics_for_ids(stats, spark.range(11, 13))
    assert_rows(metrics.select("neighborhood_id", "property_cnt"), [(11, 0), (12, 1)])


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ("neighborhood_stats(12)", (1, 100.0, 100.0, 100.0, 7.0)),
        ("neighborhood_stats(id => 13)", (0, None, None, None, None)),
        ("agent_kpis(1)", (2, 2, 4, 800.0, 200.0, date(2024, 1, 2))),
        ("agent_kpis(999)", (0, 0, 0, None, None, None)),
        ("buyer_activity(5)", (1, 0, 400.0, None, date(2024, 1, 2))),
        ("buyer_activity(NULL)", (0, 0, None, None, None)),
    ],
)
def test_sql_functions_return_exactly_one_row(spark, dashboard, call, expected):
    kpis.register_sql_functions(dashboard)
    assert rows(spark.sql(f"SELECT * FROM {call}")) == [expected]


def test_sql_functions_support_lateral_joins(spark, dashboard):
    kpis.register_sql_functions(dashboard)
    query = "SELECT n, property_cnt FROM VALUES (12), (99) t(n), LATERAL neighborhood_stats(n)"
    assert_rows(spark.sql(query), [(12, 1), (99, 0)])


def test_sql_function_pushes_down_id_predicate(spark, dashboard, capsys):
    kpis.register_sql_functions(dashboard)
    spark.sql("SELECT * FROM buyer_activity(5)").explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(buyer_id,5)") == 4

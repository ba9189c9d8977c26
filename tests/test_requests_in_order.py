"""Batch request processing produces the same tables as sequential processing."""

import random
from unittest.mock import patch

import pytest

from hearthlake import open_database
from hearthlake.jobs import changes
from hearthlake.plans.replay import log as replay
from hearthlake.plans.replay import market as replayed_market
from hearthlake.schema import BASE_TABLES, TABLES
from tests.markets import generate_market
from tests.one_by_one import Office
from tests.support import assert_rows, log, read_tables

JOB_FOR_KIND = {
    "sale": changes.record_sales,
    "financed_sale": changes.record_financed_sales,
    "add_property": changes.onboard_properties,
    "import_property": changes.merge_property_feed,
    "put_listing": changes.enforce_one_active_listing,
    "reassign_agent": changes.reassign_agents,
    "add_neighborhood": changes.add_neighborhoods,
    "delete_property": changes.delete_properties,
    "delete_buyer": changes.delete_buyers,
    "delete_neighborhood": changes.delete_neighborhoods,
}


def assert_same_tables(spark, out_dir: str, reference: Office) -> None:
    db = open_database(spark, out_dir)
    for name in [*BASE_TABLES, "transaction_audit"]:
        assert db[name].columns == TABLES[name].columns
        assert_rows(db[name], reference.tables[name])


def assert_same_rejections(spark, out_dir: str, reference: Office) -> None:
    rejected_df = open_database(spark, out_dir)["rejected_requests"]
    requests_by_seq = {
        request["request_seq"]: request
        for request in reference.tables["change_requests"]
    }
    assert_rows(
        rejected_df,
        [
            requests_by_seq[seq] | {"reason": reason}
            for seq, reason in reference.rejected
        ],
    )


@pytest.mark.parametrize("kind", JOB_FOR_KIND)
def test_job_tables_and_rejections_match_reference(
    spark, folder, tmp_path, together, kind
):
    def check(kind):
        market = generate_market(seed=2)
        out_dir = str(tmp_path / kind)
        JOB_FOR_KIND[kind](spark, folder(**market), out_dir=out_dir)
        reference = Office(market).serve(kind)
        assert_same_tables(spark, out_dir, reference)
        if not kind.startswith("delete_"):
            assert_same_rejections(spark, out_dir, reference)

    together(check)


def test_listing_outcomes_match_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reference = Office(read_tables(data_dir)).serve("put_listing")
    listing_id_by_seq = {
        r["request_seq"]: r["listing_id"] for r in reference.tables["change_requests"]
    }
    assert_rows(
        changes.enforce_one_active_listing(spark, data_dir),
        [
            (
                seq,
                listing_id_by_seq[seq],
                reference.home_of.get(listing_id_by_seq[seq]),
                outcome,
            )
            for seq, outcome in reference.outcomes.items()
        ],
    )


def assert_same_reassignments(spark, data_dir: str) -> Office:
    reference = Office(read_tables(data_dir)).serve("reassign_agent")
    assert_rows(
        changes.reassign_agents(spark, data_dir),
        [
            (seq, outcome, reference.homes_moved[seq])
            for seq, outcome in reference.outcomes.items()
        ],
    )
    return reference


@pytest.fixture(params=[20_000, 5], ids=["groups_fit", "groups_overflow"])
def group_limit(request, monkeypatch):
    monkeypatch.setattr(
        "hearthlake.changes.handover_groups.MAX_GROUP_CALLS", request.param
    )


def test_reassignments_match_reference_on_sample_data(spark, data_root, group_limit):
    data_dir = str(data_root / "sf0.01")
    reference = assert_same_reassignments(spark, data_dir)
    initial_agents = {
        home["property_id"]: home["agent_id"] for home in read_tables(data_dir)["homes"]
    }
    final_agents = {
        home["property_id"]: home["agent_id"] for home in reference.tables["homes"]
    }
    assert_rows(
        changes.agent_succession(spark, data_dir),
        [
            (home, initial_agents[home], final_agents[home], n)
            for home, n in reference.handovers_per_home.items()
        ],
    )


def make_reassignment_market(
    num_agents: int, listed_ids: list[int], reassignments: list[tuple]
) -> dict:
    """Build one home per agent, sharing its ID, and an available listing for each of ``listed_ids``."""
    return {
        "agents": [(i,) for i in range(num_agents)],
        "homes": [{"property_id": i, "agent_id": i} for i in range(num_agents)],
        "listings": [(i, i, None, "available") for i in listed_ids],
        "change_requests": log(
            *(
                ("reassign_agent", {"agent_id": a, "new_agent_id": b})
                for a, b in reassignments
            )
        ),
    }


def test_long_reassignment_chains_in_both_directions(spark, folder, group_limit):
    forward_chain = [(i, i + 1) for i in range(300)]
    reverse_chain = [(i, i + 1) for i in reversed(range(400, 700))]
    assert_same_reassignments(
        spark,
        folder(**make_reassignment_market(701, [], forward_chain + reverse_chain)),
    )


def test_reassigned_listing_blocks_agent_retirement(spark, folder, group_limit):
    reassignments = [(0, 1), (1, 2), (2, 2), (3, 2), (2, 4), (4, 4), (5, 5), (6, 5)]
    reference = assert_same_reassignments(
        spark, folder(**make_reassignment_market(7, [0], reassignments))
    )
    assert reference.rejected == [
        (3, "active_listings"),
        (6, "active_listings"),
        (8, "unknown_replacement"),
    ]


def test_active_listing_blocks_every_retirement_in_reassignment_chain(
    spark, folder, group_limit
):
    reassignments = [pair for i in range(60) for pair in ((i, i + 1), (i + 1, i + 1))]
    reference = assert_same_reassignments(
        spark, folder(**make_reassignment_market(61, [0], reassignments))
    )
    assert len(reference.rejected) == 60


def test_densely_connected_reassignments(spark, folder, group_limit):
    rng = random.Random(3)
    outgoing_agent_ids = [rng.randrange(150) for _ in range(300)]
    reassignments = [(a, a + rng.randint(-3, 3)) for a in outgoing_agent_ids]
    assert_same_reassignments(
        spark,
        folder(**make_reassignment_market(150, list(range(0, 150, 5)), reassignments)),
    )


def assert_same_replay(spark, data_dir: str, out_dir: str) -> None:
    outcomes_df = changes.replay_change_log(spark, data_dir, out_dir=out_dir)
    reference = Office(read_tables(data_dir)).serve()
    assert_rows(
        outcomes_df.select("request_seq", "outcome"), reference.outcomes.items()
    )
    assert_same_tables(spark, out_dir, reference)
    assert_same_rejections(spark, out_dir, reference)


def make_agent_retirement_market() -> dict:
    """Build a market where sales, listings, imports and reassignments allow or block retirements."""

    def make_reassignment(agent_id, new_agent_id):
        return "reassign_agent", {"agent_id": agent_id, "new_agent_id": new_agent_id}

    requests = [
        make_reassignment(0, 0),
        ("sale", {"property_id": 0}),
        make_reassignment(0, 0),
        ("add_property", {"agent_id": 0}),
        ("add_property", {"agent_id": 1}),
        make_reassignment(1, 1),
        make_reassignment(1, 2),
        make_reassignment(2, 3),
        make_reassignment(3, 3),
        ("delete_property", {"property_id": 7}),
        make_reassignment(3, 3),
        ("import_property", {"csv_line": "4,,,,,,5"}),
        make_reassignment(4, 4),
        make_reassignment(5, 5),
        ("put_listing", {"listing_id": 4, "status": "sold"}),
        make_reassignment(5, 5),
    ]
    return make_reassignment_market(7, [0, 4], []) | {"change_requests": log(*requests)}


def make_home_deletion_market() -> dict:
    """Build listing upserts for a missing home around a no-op delete, import, delete and re-import."""
    upserts = [
        (
            "put_listing",
            {"listing_id": listing_id, "property_id": property_id, "status": "sold"},
        )
        for listing_id, property_id in [(1, 9), (2, None), (3, 9)]
    ]
    deletes = [
        ("delete_property", {"property_id": property_id}) for property_id in (9, None)
    ]
    imports = [("import_property", {"csv_line": "9,,,,,,"})]
    requests = (upserts + deletes + upserts + imports) * 2 + upserts
    return {"listings": [(1, 9)], "change_requests": log(*requests)}


REPLAYED_MARKETS = {
    "retirements": make_agent_retirement_market(),
    "listings": make_home_deletion_market(),
    "messy": generate_market(seed=4),
    "messy again": generate_market(seed=5),
    "messy and long": generate_market(seed=41, requests=500),
}


@pytest.mark.parametrize("market", ["sample", *REPLAYED_MARKETS])
def test_full_log_replay_matches_reference(
    spark, data_root, folder, tmp_path, together, market
):
    def check(market):
        synthetic_tables = REPLAYED_MARKETS.get(market)
        data_dir = (
            folder(**synthetic_tables)
            if synthetic_tables
            else str(data_root / "sf0.001")
        )
        assert_same_replay(spark, data_dir, str(tmp_path / market))

    together(check)


def test_dependent_retirements_do_not_each_trigger_a_replay(spark, folder, out):
    reassignments = [pair for i in range(2) for pair in ((i, i + 1), (i + 1, i + 1))]
    market = make_reassignment_market(3, [], [(None, None), *reassignments])
    listing_request = {
        "kind": "put_listing",
        "listing_id": 1,
        "property_id": 0,
        "status": "available",
    }
    market["change_requests"][0] |= listing_request
    with patch.object(replay, "play_market", wraps=replay.play_market) as replay_spy:
        outcomes_df = changes.replay_change_log(spark, folder(**market), out_dir=out)
    assert (
        outcomes_df.filter("outcome = 'active_listings'").count() == 2
        and replay_spy.call_count == 2
    )


def test_corrected_retirement_replays_only_affected_homes(spark, folder, out):
    requests = [
        ("sale", {"property_id": 0}),
        ("reassign_agent", {"agent_id": 0, "new_agent_id": 0}),
        ("import_property", {"csv_line": "9,,,,,,0"}),
        ("delete_property", {"property_id": 9}),
        ("sale", {"property_id": 1}),
        ("put_listing", {"listing_id": 7, "property_id": 1, "status": "available"}),
        ("sale", {"property_id": 2}),
    ]
    mortgages = [{"mortgage_id": 2, "property_id": 9}]
    market = make_reassignment_market(3, [0, 1], []) | {
        "change_requests": log(*requests),
        "mortgages": mortgages,
    }
    original_track_presence = replayed_market.track_presence
    property_ids_per_call = []

    def track_presence_spy(requests_df, *args):
        property_ids_per_call.append(
            {
                property_id
                for (property_id,) in requests_df.select("property_id").collect()
            }
        )
        return original_track_presence(requests_df, *args)

    with patch.object(replayed_market, "track_presence", track_presence_spy):
        assert_same_replay(spark, folder(**market), out)
    assert property_ids_per_call == [{0, 1, 2, 9}, {1, 9}]

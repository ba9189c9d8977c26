"""Bulk inserts and moves with row-level rejection match sequential processing."""

import random
from functools import partial

import pytest

from hearthlake import open_database
from hearthlake.changes.row_by_row import insert_each
from hearthlake.changes.rows import apply_with_validation
from hearthlake.jobs import changes
from hearthlake.operators import first_come, relocation
from tests.markets import generate_market
from tests.one_by_one import Office
from tests.support import assert_rows, make_df, read_tables, rows


def test_winning_claims_match_sequential_allocation(spark, monkeypatch):
    monkeypatch.setattr(first_come, "PLAIN_PASSES", 1)
    rng = random.Random(1)
    chained_slots = [{1000 + i, 1001 + i} for i in range(500)]
    random_slots = [
        {rng.randrange(60), rng.randrange(60), rng.choice([0, 60 + i])}
        for i in range(200)
    ]
    allocated_slots, expected = set(), []
    for seq, slots in enumerate(chained_slots + random_slots):
        if allocated_slots.isdisjoint(slots):
            allocated_slots |= slots
            expected += [(seq, slot) for slot in slots]
    claims = [
        (seq, slot)
        for seq, slots in enumerate(chained_slots + random_slots)
        for slot in slots
    ]
    winners_df = first_come.select_winning_claims(
        make_df(spark, "turn bigint, slot int", claims), fold_limit=300
    )
    assert_rows(winners_df, expected)


def test_rejected_seller_does_not_reserve_unique_values(spark, folder, out):
    sellers = [
        (1, "", "a", 1),
        (2, "", "a", 2),
        (3, "", "b", 2),
        (3, "", "c", 3),
        (4, "", "d", 9),
    ]
    source = folder(
        homes=[(1,), (2,), (3,)], sellers=[*sellers, sellers[0], (None, "", "d", 3)]
    )
    assert_rows(
        changes.register_sellers(spark, source, out_dir=out).select(
            "row_no", "outcome", "held_by"
        ),
        [(1, "inserted", None), (2, "duplicate_email", 1), (3, "inserted", None)]
        + [
            (4, "duplicate_id", 3),
            (5, "unknown_property", None),
            (6, "inserted", None),
        ],
    )
    db = open_database(spark, out)
    assert_rows(db["sellers"], [sellers[0], sellers[2], (5, "", "d", 3)])
    assert db["refused_rows"].count() == 3


def test_insert_each_validates_against_existing_and_earlier_rows(
    spark, database, at_scale
):
    existing_rows = [(1, 1, None, "available"), (2, 1, None, "available")]
    db = database(homes=[(1,), (2,)], listings=existing_rows)
    expected_by_row = {
        (5, 2, "pending"): ("bad_status", None),
        (2, 2, "available"): ("duplicate_id", 2),
        (6, 1, "available"): ("second_active", 1),
        (6, 3, "sold"): ("unknown_property", None),
        (6, 2, "available"): ("inserted", None),
        (5, 2, "available"): ("second_active", 6),
        (None, 2, "sold"): ("inserted", None),
    }
    ddl = "line int, listing_id bigint, property_id bigint, status string"
    incoming_df = make_df(
        spark, ddl, [(line, *row) for line, row in enumerate(expected_by_row)]
    )
    change = insert_each(db, "listings", incoming_df, ["line"])
    assert rows(change.outcomes.orderBy("row_no"), "outcome", "held_by") == list(
        expected_by_row.values()
    )
    result = apply_with_validation(db, change, on_error="reject")
    assert_rows(result.db.ids("listings"), [(1,), (2,), (6,), (7,)])
    assert result.errors.count() == 5


@pytest.mark.parametrize("market", ["sample", "messy"])
def test_listing_moves_match_sequential_processing(
    spark, data_root, folder, tmp_path, together, market
):
    def check(market):
        source = (
            folder(**generate_market(5))
            if market == "messy"
            else str(data_root / "sf0.01")
        )
        reference = Office(read_tables(source))
        out_dir = str(tmp_path / market)
        assert_rows(
            changes.move_listings(spark, source, out_dir=out_dir),
            reference.move_listings(),
        )
        db = open_database(spark, out_dir)
        assert_rows(db["listings"], reference.tables["listings"])
        assert_rows(
            db["rejected_requests"].select("request_seq", "reason"), reference.rejected
        )

    together(check)


def test_oversized_group_matches_sequential_processing(spark, monkeypatch):
    with_low_fold_limit = partial(relocation.refused_claims, fold_limit=8)
    monkeypatch.setattr(relocation, "refused_claims", with_low_fold_limit)
    rng, closed_slot = random.Random(8), 6
    member_states = {
        member: (rng.choice([0, closed_slot, member]), member % 2 == 0)
        for member in range(6)
    }
    moves = [
        (None, member, *state, state[0] == closed_slot)
        for member, state in member_states.items()
    ]
    expected_rejections = []
    for seq in range(60):
        member, slot = rng.randrange(8), rng.choice(
            [0, 0, None, rng.randrange(closed_slot + 1)]
        )
        holds_slot = slot is not None and rng.random() < 0.6
        moves.append((seq, member, slot, holds_slot, slot == closed_slot))
        if holds_slot and any(
            state == (slot, True) for m, state in member_states.items() if m != member
        ):
            expected_rejections.append((seq, relocation.TAKEN))
        elif slot == closed_slot and member_states.get(member, (None,))[0] != slot:
            expected_rejections.append((seq, relocation.CLOSED))
        else:
            member_states[member] = (slot, holds_slot)
    moves += [(100, 20, 20, True, False), (101, 21, 20, True, False)]
    ddl = "seq bigint, member bigint, slot bigint, holds boolean, closed boolean"
    rejected_df = relocation.find_rejected_moves(
        make_df(spark, ddl, moves), group_limit=5
    )
    assert_rows(rejected_df, [*expected_rejections, (101, relocation.TAKEN)])

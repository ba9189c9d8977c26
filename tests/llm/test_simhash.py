"""Test SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hearthlake.llm.hamming_trie import find_close_pairs
from hearthlake.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, make_df, rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_connected_components(records: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, *_ in records]
    result = []
    for (doc_id, *_), fingerprint in zip(records, fingerprints):
        component = {fingerprint}
        while (
            frontier := {
                p
                for p in fingerprints
                for q in component
                if hamming_distance(p, q) <= 2
            }
            - component
        ):
            component |= frontier
        member_ids = [
            row[0]
            for row, p in zip(records, fingerprints)
            if p in component and row[0] is not None
        ]
        result.append((doc_id, fingerprint, min(member_ids, default=None)))
    return result


@pytest.mark.parametrize(("limit", "max_members"), [(2, 100), (5, 10_000), (0, 10)])
def test_trie_join_finds_each_close_pair_once(spark, limit, max_members):
    rng = random.Random(limit)
    # A cluster sharing its top 21 bits plus unrelated fingerprints, both with near-duplicate chains.
    fingerprints = [2**64 - 1 - rng.getrandbits(43) for _ in range(60)]
    fingerprints += [0, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ rng.getrandbits(2) << 40
        )
    fingerprints_df = make_df(
        spark, "fingerprint bigint", zip(map(signed, fingerprints))
    )
    pairs_df = find_close_pairs(fingerprints_df, limit, max_members)
    all_pairs = combinations(sorted(set(map(signed, fingerprints))), 2)
    assert_rows(
        pairs_df.selectExpr("least(a, b) AS low", "greatest(a, b) AS high", "distance"),
        [
            (a, b, hamming_distance(a, b))
            for a, b in all_pairs
            if hamming_distance(a, b) <= limit
        ],
    )


def test_edge_case_rows_and_transitive_near_duplicates(spark):
    chain = [
        (100 - i, generate_text("base", 1500) + generate_text("tail", 6 * i))
        for i in range(12)
    ]
    records = (
        EDGE_CASE_ROWS
        + chain
        + [(30, "Two words"), (31, "two\tWORDS"), (32, "a b c d"), (33, "é")]
    )
    expected = reference_connected_components(records)
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected[12:], 2)
    )
    assert_rows(find_near_duplicates(make_documents_df(spark, records)), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert_rows(
        drop_near_duplicates(docs_df),
        [rows(docs_df)[i] for i in (0, 3, 4, 7, 8, 9, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(make_documents_df(spark, []))) == []

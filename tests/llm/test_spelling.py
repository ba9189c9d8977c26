"""Test spelling variants against a brute-force pairwise comparison of all words."""

import random
from collections import Counter
from itertools import permutations

import pytest

from hearthlake.llm.spelling import spelling_variants, word_occurrences
from tests.llm.corpora import LONG_TEXT, make_documents_df
from tests.support import assert_rows, make_df, rows


def is_spelling_neighbor(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(word, other)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:mismatch_index] + longer[mismatch_index + 1 :] == shorter


def reference_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_spelling_neighbor(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = (
            best if candidates and counts[best] >= 10 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def generate_word_counts() -> dict[str, int]:
    """Generate counts for words with colliding letter groups, anagrams and their neighbors, and long runs."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abqré😀", k=rng.randint(0, 6))) for _ in range(700)}
    anagrams = ["".join(letters) for letters in permutations("stone")]
    words |= {
        *anagrams,
        *(word[1:] for word in anagrams),
        *(f"{w}s" for w in anagrams[::3]),
    }
    words |= {
        "z" * length + suffix
        for length in (6, 7, 8, 9, 500, 501)
        for suffix in ("", "j", "y")
    }
    return {word: rng.choice([1, 1, 1, 2, 10, 10, 20, 100]) for word in sorted(words)}


@pytest.mark.parametrize("subtree_words", [None, 40])
def test_matches_brute_force_regardless_of_trie_partitioning(
    spark, together, subtree_words
):
    counts = generate_word_counts()

    def assert_matches_reference(subtree_words):
        occurrences_df = make_df(
            spark, "word string", zip([None, *Counter(counts).elements()])
        )
        variants_df = spelling_variants(
            occurrences_df, 0, 1, subtree_words=subtree_words
        )
        assert_rows(variants_df, reference_corrections(counts))

    together(assert_matches_reference)


def test_corrections_resolve_to_root_and_break_ties_lexicographically(spark):
    counts = {
        "seperete": 2,
        "seperate": 20,
        "separete": 20,
        "separate": 200,
        "separates": 21,
    }
    text = " ".join(Counter(counts | {"separat": 1, "seprat": 50}).elements())
    assert_rows(
        spelling_variants(word_occurrences(make_documents_df(spark, [(1, text)]))),
        [
            ("seperete", "separete", "separate", 2, 2, 20),
            ("seperate", "separate", "separate", 20, 2, 200),
            ("separete", "separate", "separate", 20, 2, 200),
            ("separate", None, "separate", 200, 3, None),
            ("separates", None, "separates", 21, 1, None),
        ],
    )


def test_extracts_words_from_edge_case_rows(spark):
    duplicate_row = (None, "ÉLÉPHANT,Elephants9short")
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            duplicate_row,
            duplicate_row,
            (3, f"{LONG_TEXT} Thelastword"),
        ],
    )
    occurrences = rows(word_occurrences(docs_df))
    assert occurrences[:4] == [(None, "ÉlÉphant"), (None, "elephants")] * 2
    assert occurrences[-1] == (3, "thelastword")


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    empty_df = word_occurrences(make_documents_df(spark, []))
    assert rows(spelling_variants(empty_df)) == []
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(empty_df, dominance=1)

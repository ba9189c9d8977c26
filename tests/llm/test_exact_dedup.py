"""Test chunk-based exact deduplication against full-text comparison."""

import hashlib

import pytest

from hearthlake.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, rows

# Texts with reordered or repeated sentences, and texts that differ by one character.
SIMILAR_DOCUMENTS = list(
    enumerate(
        ["A. B.", " B.A.", "A. B. B.", "A. B.", "A. b.", "A. B. ", "x" * 3000], 20
    )
)


def reference_dedup_results(values: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text, *_ in values:
        matching_ids = [
            other_id
            for other_id, other_text, *_ in values
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append(
            (doc_id, canonical_id, len(matching_ids), doc_id == canonical_id, digest)
        )
    return results


@pytest.mark.parametrize(
    "values", [EDGE_CASE_ROWS + SIMILAR_DOCUMENTS, []], ids=["odd", "empty"]
)
def test_matches_full_text_comparison(spark, values):
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, values)),
        reference_dedup_results(values),
    )


def test_handles_hash_collisions_and_heavy_duplication(spark, at_scale):
    values = (
        EDGE_CASE_ROWS[4:]
        + SIMILAR_DOCUMENTS
        + [(doc_id, "A. B.") for doc_id in range(100, 140)]
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, values), chunk_bytes=2, id_bits=1
    )
    assert_rows(result_df, reference_dedup_results(values))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        generate_text(1, 3000),
        "A new start " + generate_text(1, 3000),
        "😀" * 5000,
    ]
    chunked_df = content_defined_chunks(make_documents_df(spark, enumerate(texts)))
    chunks = dict(rows(chunked_df, "text", "chunks"))
    assert ["".join(chunks[text]) for text in texts] == texts
    assert (
        len(chunks[texts[0]]) > 8
        and len({*chunks[texts[0]]} - {*chunks[texts[1]]}) <= 2
    )


def test_keeps_one_full_row_per_text_with_single_shuffle(spark, at_scale, capsys):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    deduplicated_df.explain()
    assert "hashpartitioning(cast(" not in capsys.readouterr().out
    assert_rows(deduplicated_df, [rows(docs_df)[i] for i in (1, 2, 3, 6, 7, 8, 9, 11)])

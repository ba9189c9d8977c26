"""Test that document decisions are applied exactly, regardless of Bloom filter false positives."""

import pytest
from pyspark.sql import functions as F

from hearthlake.llm import documents as applying
from hearthlake.llm.documents import document_key, keep_documents, with_decisions
from hearthlake.operators import bit_sets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, make_df, rows


@pytest.mark.parametrize(
    "words", [1 << 22, 6, 1], ids=["sharp", "crowded", "no filter"]
)
def test_drops_keeps_and_replicates_documents(spark, at_scale, monkeypatch, words):
    monkeypatch.setattr(bit_sets, "MAX_WORDS", words)
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_ROWS + [(doc_id, "same", "en", "a") for doc_id in range(100, 400)],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("_word", "_bits", "KEY_HASH")}
    )
    copies = F.coalesce(F.pmod("doc.doc_id", F.lit(3)), F.lit(1))
    unique_rows = {row[:2]: row for row in rows(docs_df)}
    assert_rows(
        keep_documents(docs_df, docs_df.select(document_key().alias("doc")), copies),
        [
            row
            for (doc_id, _), row in unique_rows.items()
            for _ in range(1 if doc_id is None else doc_id % 3)
        ],
    )


def test_most_documents_bypass_decision_join(spark, monkeypatch):
    join_row_counts = []

    def spy_with_decisions(docs_df, *args):
        join_row_counts.append(docs_df.count())
        return with_decisions(docs_df, *args)

    monkeypatch.setattr(applying, "with_decisions", spy_with_decisions)
    docs_df = spark.range(9000).selectExpr("id AS doc_id", "string(id) AS text")
    decisions_df = docs_df.select(document_key().alias("doc"))
    assert (
        keep_documents(docs_df, decisions_df, F.col("doc.doc_id") % 3 > 0).count()
        == 6000
    )
    assert sum(join_row_counts) < 120


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [(1, "same", "b.example"), (1, "same", "a.example")]
    for values in (duplicates, duplicates[::-1]):
        docs_df = make_df(
            spark, "doc_id bigint, text string, url string", values
        ).coalesce(1)
        deduplicated_df = keep_documents(
            docs_df, docs_df.select(document_key().alias("doc")), F.lit(True)
        )
        assert rows(deduplicated_df) == [duplicates[1]]

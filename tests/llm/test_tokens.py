"""Test token counts, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthlake.llm import bpe
from hearthlake.llm.jobs import encode_with_digests
from hearthlake.llm.ragged import Ragged
from hearthlake.llm.token_counts import count_tokens, count_symbols_after_merges
from hearthlake.llm.vocabulary import Vocabulary, default_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, make_df

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "aa",
    "the",
    "00",
    "é",
    "😀",
    "=-",
]
ONE_LONG_WORD = "".join(filter(str.isalpha, generate_text(1, 1000)))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


def encode_with_library(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def assert_matches_library(
    texts: list[str], vocabulary: Vocabulary, library: Tokenizer
) -> None:
    expected = [encode_with_library(library, text) for text in texts]
    ids = bpe.encode_texts(texts, vocabulary)
    assert ids.to_lists().to_pylist() == expected
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == texts
    pre_tokens = vocabulary.pre_tokenize(texts)
    counts = count_symbols_after_merges(pre_tokens.symbols, vocabulary)[
        pre_tokens.texts.values
    ]
    assert Ragged(counts, pre_tokens.texts.offsets).sums().tolist() == list(
        map(len, expected)
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_arbitrary_texts_match_library(vocabulary, library, texts):
    assert_matches_library(texts, vocabulary, library)


def test_long_pre_tokens_and_tied_pairs_match_library(vocabulary, library):
    runs = [char * length for char in "a=0 " for length in (3, 63, 64, 65, 1001)]
    assert_matches_library([*runs, ONE_LONG_WORD, "ab" * 500], vocabulary, library)


def test_character_classes_match_library(vocabulary, library):
    code_points = (
        code_point
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    pre_tokens = vocabulary.pre_tokenize([text]).texts.values
    assert len(pre_tokens) == len(library.pre_tokenizer.pre_tokenize_str(text))


@pytest.mark.parametrize("values", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_computes_token_counts_and_digests_for_every_row(spark, library, values):
    expected_counts, expected_digests = [], []
    for doc_id, text, *_ in values:
        ids, utf8 = encode_with_library(library, text), (text or "").encode()
        hashes = (
            hashlib.sha256(b).hexdigest()
            for b in (struct.pack(f"<{len(ids)}I", *ids), utf8)
        )
        expected_counts.append((doc_id, len(utf8), len(ids)))
        expected_digests.append((doc_id, len(ids), *hashes, ids))
    assert_rows(count_tokens(make_documents_df(spark, values)), expected_counts)
    assert_rows(encode_with_digests(make_documents_df(spark, values)), expected_digests)


def test_decodes_truncated_unknown_and_null_ids(spark, library):
    id_lists = [encode_with_library(library, "a😀")[:-1], [50256, 10**6, 64], []]
    records = enumerate([*id_lists, None, [None, 64]])
    encoded_df = make_df(spark, "doc_id int, token_ids array<int>", records)
    texts = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows(bpe.decode(encoded_df.coalesce(1)), enumerate([*texts, "", "a"]))


def test_rejects_unsupported_vocabularies(spark, tmp_path):
    spec = json.loads(Path(default_tokenizer()).read_text())
    path = tmp_path / "changed.json"
    spec["model"]["merges"].reverse()
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="ranks before"):
        count_tokens(make_documents_df(spark, []), str(path))
    path.write_text(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(path))

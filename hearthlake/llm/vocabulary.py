"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from hearthlake.llm.ragged import Ragged

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
NEWER_CHARACTERS = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_HIGH_CODE_POINTS = re.compile("[^\x00-\u0557]")


def default_tokenizer() -> str:
    """Return the default tokenizer's path under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to {DEFAULT_FILE}'s folder"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded batch of pre-tokenized texts.

    Attributes:
        symbols: The unmerged token ids of each distinct pre-token.
        texts: The pre-tokens of each text, as indices into ``symbols``.
    """

    symbols: Ragged
    texts: Ragged


class Vocabulary:
    """A tokenizer's tokens and merges, stored as arrays (about 3 MB per 50,000 tokens).

    Attributes:
        tokens: Token bytes, indexed by token id.
        merged: The token id produced by each merge, indexed by rank.
        no_merge: Sentinel rank for pairs that cannot be merged, greater than every valid rank.
    """

    def __init__(self, path: str | None = None):
        spec = json.loads(Path(path or default_tokenizer()).read_text(encoding="utf-8"))
        _require_byte_level(spec)
        ids = spec["model"]["vocab"]
        byte_map = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        decoded = {
            i: bytes(map(byte_map.get, t))
            for t, i in ids.items()
            if t not in self._added
        }
        decoded |= {i: content.encode() for content, i in self._added.items()}
        self._size = max(decoded) + 1
        self.tokens = Ragged.of_bytes(
            pa.array([decoded.get(i, b"") for i in range(self._size)])
        )
        self.merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self.no_merge = len(merges)
        self._byte_ids = np.array(
            [ids[c] for c in sorted(byte_map, key=byte_map.get)], np.int32
        )
        self._pairs = pd.Index(
            [ids[a] * self._size + ids[b] for a, b in merges], np.int64
        )
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __len__(self) -> int:
        return self._size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each element-wise pair of ``left`` and ``right`` tokens."""
        indices = self._pairs.get_indexer(left.astype(np.int64) * self._size + right)
        return np.where(indices < 0, self.no_merge, indices).astype(np.int32)

    def rank(self, left: int, right: int) -> int:
        pair = left * self._size + right
        return self._pairs.get_loc(pair) if pair in self._pairs else self.no_merge

    def merges_follow_their_parts(self) -> bool:
        """Check that every merge ranks after those that produce its inputs, as in training order."""
        ranks = np.arange(self.no_merge)
        token_ranks = np.full(self._size, -1)
        np.maximum.at(token_ranks, self.merged, ranks)
        left, right = np.divmod(self._pairs.to_numpy(), self._size)
        return bool((np.maximum(token_ranks[left], token_ranks[right]) < ranks).all())

    def pre_tokenize(self, texts: list[str]) -> PreTokens:
        """Split texts into pre-tokens. An added token, such as EOS, becomes a single symbol."""
        pre_tokens, offsets = [], [0]
        for text in texts:
            for i, part in enumerate(self._added_pattern.split(text)):
                pre_tokens += [part] if i % 2 else _pre_tokenize(part)
            offsets.append(len(pre_tokens))
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        pre_token_bytes = Ragged.of_bytes(encoded.dictionary)
        symbols = self._byte_ids[pre_token_bytes.values]
        starts = pre_token_bytes.offsets[:-1]
        lengths = pre_token_bytes.lengths
        for content, token_id in self._added.items():
            if (dict_idx := encoded.dictionary.index(content).as_py()) >= 0:
                symbols[starts[dict_idx]], lengths[dict_idx] = token_id, 1
        return PreTokens(
            Ragged(symbols, pre_token_bytes.offsets).cut(starts, lengths),
            Ragged(encoded.indices.to_numpy(), np.array(offsets)),
        )


def _pre_tokenize(text: str) -> list[str]:
    if text.isascii() or not (
        _HIGH_CODE_POINTS.search(text) and NEWER_CHARACTERS.search(text)
    ):
        return PRE_TOKEN.findall(text, concurrent=False)
    matches = PRE_TOKEN.finditer(NEWER_CHARACTERS.sub("?", text))
    return [text[match.start() : match.end()] for match in matches]


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; others start at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {chr(256 + i): byte for i, byte in enumerate(unprintable)}


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix or dropout"
        )

"""Vectorized BPE token counting over all pre-tokens in a batch.

Pre-tokens are stored in a single ragged array. On each iteration, every sequence merges all
occurrences of its lowest-ranked pair. Sequences with no mergeable pairs leave the active set, and
their remaining symbols are their final tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import slice_batches, text_or_empty
from hearthlake.llm.ragged import Ragged, lengths_to_offsets, flag_run_starts
from hearthlake.llm.vocabulary import Vocabulary
from hearthlake.operators.frames import get_schema_ddl


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    Null and empty texts have 0 bytes and 0 tokens, and texts are never truncated. Special tokens
    are not added, but one that appears literally in a text counts as a single token. Null and
    duplicate ids pass through unchanged, other columns are ignored, and empty input yields no rows.

    Args:
        tokenizer: Path to a byte-level BPE tokenizer file on the submitting machine.
    """
    vocabulary = Vocabulary(tokenizer)
    if not vocabulary.merges_follow_their_parts():
        raise ValueError(
            "A merge ranks before one of its parts; count with bpe.encode instead"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            pre_tokens = vocabulary.pre_tokenize(batch["text"].to_pylist())
            symbol_counts = count_symbols_after_merges(pre_tokens.symbols, vocabulary)
            counts = Ragged(
                symbol_counts[pre_tokens.texts.values], pre_tokens.texts.offsets
            ).sums()
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    df = docs.select("doc_id", n_bytes.alias("n_bytes"), text_or_empty().alias("text"))
    return df.mapInArrow(
        count_partition, f"{get_schema_ddl(df.drop('text'))}, n_tokens bigint"
    )


def count_symbols_after_merges(sequences: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of symbols left in each non-empty sequence after all BPE merges."""
    counts = sequences.lengths
    active = np.arange(len(counts))
    symbols = sequences.values.copy()
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(active):
        lengths = counts[active]
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = vocabulary.no_merge
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks < vocabulary.no_merge
        seq_idx = np.repeat(np.arange(len(active)), lengths)
        keep_mask = can_merge[seq_idx]

        merge_idx = _select_non_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == min_ranks[seq_idx]))
        )
        symbols[merge_idx] = vocabulary.merged[ranks[merge_idx]]
        counts[active] -= np.bincount(seq_idx[merge_idx], minlength=len(active))
        keep_mask[merge_idx + 1] = False
        ranks[merge_idx] = -1
        active = active[can_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]

        is_new = ranks < 0
        stale_idx = np.flatnonzero(is_new[:-1] | is_new[1:])
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])
    return counts


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (as in "aaaa")."""
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(flag_run_starts(positions - index), index, 0)
    )
    return positions[(index - run_starts) % 2 == 0]

"""Per-document text statistics, computed with Spark built-in functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.documents import WHITE_SPACE, text_or_empty

# Characters that are common in markup, menus and spam, and rare in prose.
SYMBOLS = "[#*$%&|<>]"

WINDOW_WORDS = 3
MAX_SHORT_WORD_LENGTH = 3


def text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols`` and these counts per row; all are 0 for null or empty text.

    n_words, n_short_words, word_chars:
        Words, words of at most ``MAX_SHORT_WORD_LENGTH`` code points, and code points in all words.
    n_non_letters, n_symbols, n_digits:
        Code points within words that are non-letters, ``SYMBOLS`` and digits, respectively.
    n_lines, n_dup_lines:
        Non-blank lines, and non-blank lines that duplicate an earlier one.
    n_repeat_words:
        Words covered by a repeated three-word window (trigram), including its first occurrence.
    """
    words = F.array_remove(F.split("text", f"[{WHITE_SPACE}]+"), "")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    non_letters = F.regexp_replace("text", rf"[\p{{L}}{WHITE_SPACE}\p{{M}}]+", "")
    counts = {
        "n_words": F.size("words"),
        "n_short_words": F.size(
            F.filter("words", lambda word: F.length(word) <= MAX_SHORT_WORD_LENGTH)
        ),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_non_letters": F.length("non_letters"),
        "n_symbols": F.regexp_count("non_letters", F.lit(SYMBOLS)),
        "n_digits": F.regexp_count("non_letters", F.lit(r"\p{Nd}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(F.col("suspects")),
    }
    return (
        docs.select(
            F.struct(*passthrough_cols).alias("carried"), text_or_empty().alias("text")
        )
        .withColumns({"words": words, "lines": lines, "non_letters": non_letters})
        .withColumn("hashed", _hashed_windows(F.col("words")))
        .withColumn(
            "suspects", _windows_with_shared_hash(F.col("words"), F.col("hashed"))
        )
        .select(
            "carried.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _hashed_windows(words: Column) -> Column:
    """Return sorted longs packing each window's hash (high 32 bits) and position (low 32 bits)."""

    def pack_window(_: Column, position: Column) -> Column:
        window = (words[position + offset] for offset in range(WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(*window), 32) + position

    return F.sort_array(
        F.transform(F.array_repeat(F.lit(0), F.size(words) - 2), pack_window)
    )


def _windows_with_shared_hash(words: Column, packed_hashes: Column) -> Column:
    """Return the text and position of candidate duplicate windows, sorted for exact comparison."""

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = F.concat_ws(" ", F.slice(words, position + 1, WINDOW_WORDS))
        return F.struct(window.alias("window"), position.alias("place"))

    return F.sort_array(
        F.transform(
            _repeats(packed_hashes, lambda x: F.shiftright(x, 32)), unpack_window
        )
    )


def _count_words_in_repeated_windows(candidates: Column) -> Column:
    positions = _repeats(candidates, lambda candidate: candidate["window"])["place"]
    word_indices = F.transform(
        positions, lambda start: F.array(*(start + i for i in range(WINDOW_WORDS)))
    )
    return F.size(F.array_distinct(F.flatten(word_indices)))


def _repeats(sorted_items: Column, key: Callable[[Column], Column]) -> Column:
    """Filter a sorted array to the items that share a ``key`` with an adjacent item."""

    def matches_neighbor(item: Column, index: Column) -> Column:
        previous_key, next_key = (
            key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
        )
        return (key(item) == previous_key) | (key(item) == next_key)

    return F.filter(sorted_items, matches_neighbor)

"""Map rare spelling variants in a corpus to their more frequent forms."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.frequency_trie import near_pairs
from hearthlake.operators.graphs import find_roots
from hearthlake.sources.scratch import frees_scratch, materialize

# Regex character class for ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"

# Below this length, words at edit distance 1 are usually distinct words rather than variants.
MIN_LENGTH = 7


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Only A-Z are lowercased. Null and empty texts produce no rows, and long texts are never
    truncated. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    # ``translate`` is slow, so use it only where ``lower`` could also change non-ASCII letters.
    ascii_lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length("word") == F.length("word")
    words = docs.select("doc_id", F.explode(tokens).alias("word"))
    return words.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(ascii_lowered)
    )


@frees_scratch
def spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    subtree_words: int | None = None,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    ``n`` is the word's row count, including duplicates. ``n_near`` counts its neighbors at
    Levenshtein distance 1, measured in code points. ``form`` is the most frequent neighbor, with
    ties broken by code-point order, provided it meets the ``dominance`` threshold; otherwise
    ``form`` and ``form_n`` are null. ``root`` is the word reached by following ``form``
    transitively. Null words and other columns are ignored. There is no maximum word length, and
    empty input returns no rows.

    Args:
        min_length, min_count: Words below either threshold are excluded.
        dominance: Minimum ratio of a form's frequency to the word's; must be greater than 1.
        subtree_words: See ``near_pairs``.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    long_words = occurrences.filter(F.length("word") >= min_length)
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(F.col("n") >= min_count))
    edges = near_pairs(vocabulary, subtree_words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, near, near_n)"
    )
    # Order neighbors by descending frequency, then by word, so the minimum is the best match.
    sort_key = F.struct((-F.col("near_n")).alias("rarity"), "near")
    best_match = F.min(F.when(F.col("near_n") >= dominance * F.col("n"), sort_key))
    word_stats = materialize(
        edges.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.count("near").alias("n_near"),
            best_match["near"].alias("form"),
            (-best_match["rarity"]).alias("form_n"),
        )
    )
    variants = word_stats.filter(F.col("form").isNotNull())
    resolved_variants = find_roots(
        variants.withColumns({"node": F.col("word"), "parent": F.col("form")})
    )
    roots = word_stats.filter(F.col("form").isNull()).withColumn("root", F.col("word"))
    output_cols = ["word", "form", "root", "n", "n_near", "form_n"]
    return resolved_variants.select(*output_cols).union(roots.select(*output_cols))

"""Join texts to the LIKE patterns they match, without a cross join.

One literal substring of each pattern is chosen as its anchor. An anchor is indexed by the n-grams
that start at its first k bytes, so it is enough to probe every k-th position of a text: wherever
the anchor occurs, one probe hits an indexed n-gram. A hit gives the candidate offsets and lengths,
and those substrings are extracted and equi-joined to the anchors. Both sides may be large, and the
cost per text does not grow with the number of patterns that share a prefix. Positions are measured
in bytes, because finding the n-th character of a string is O(n).

An index that is too large to broadcast is replaced by a Bloom filter. Either way the texts are
searched map-side, and about one row per occurrence of an anchor is shuffled.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.functions.patterns import extract_literals, matches_like_pattern
from hearthlake.operators.bit_sets import BitSet, tagged_hash_sql
from hearthlake.operators.frames import is_broadcastable, repartition_if_small
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.sources.scratch import materialize

# Minimum anchor length in bytes ("reach") -> stride k. N-grams are as wide as that length allows.
STRIDES = {15: 8, 8: 5, 4: 3, 2: 2, 1: 1, 0: 1}

# Fraction of the texts sampled in advance, used only to detect hot anchors.
_SKEW_SAMPLE_FRACTION = 0.02


def like_join(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per ``text_id`` and row of ``patterns`` where ``text LIKE pattern``.

    Args:
        texts: ``text_id`` (unique) and ``text``.
        patterns: ``pattern`` (unique, built by ``contains_pattern``) and any passthrough columns.
    """
    anchored = materialize(_assign_anchors(patterns))
    texts = repartition_if_small(
        texts.filter("text IS NOT NULL").selectExpr("text_id", "binary(text) AS text")
    )
    extract_candidates = _build_candidate_extractor(anchored)
    skew_sample = (
        None
        if is_broadcastable(anchored)
        else extract_candidates(texts.sample(_SKEW_SAMPLE_FRACTION, seed=0))
    )
    candidates = join_to_one(
        extract_candidates(texts), anchored, "anchor", "inner", skewed_like=skew_sample
    )
    is_match = matches_like_pattern(F.col("text").cast("string"), F.col("pattern"))
    matches = candidates.filter(F.col("anchor_suffices") | is_match)
    # Partition by text_id so that downstream aggregations and joins on it avoid another shuffle.
    return (
        matches.select("text_id", *patterns.columns).repartition("text_id").distinct()
    )


def _assign_anchors(patterns: DataFrame) -> DataFrame:
    """Anchor each pattern on the literal shared by the fewest patterns, or '' if it has none."""
    is_plain_substring = F.col("pattern").rlike(r"\A%[^%_\\]*+%\z")
    flagged = patterns.withColumn("anchor_suffices", is_plain_substring)
    literals = flagged.withColumn(
        "anchor", F.explode_outer(extract_literals(F.col("pattern")))
    ).fillna("", ["anchor"])
    candidates = literals.filter(~F.col("anchor_suffices"))
    anchor_counts = candidates.groupBy("anchor").agg(F.count("*").alias("sharing"))
    rarest_anchors = top_n_per_group(
        join_to_one(candidates, anchor_counts, "anchor"),
        ["pattern"],
        ["sharing", F.length("anchor").desc(), "anchor"],
    )
    anchored = literals.filter("anchor_suffices").unionByName(
        rarest_anchors.drop("sharing")
    )
    return anchored.withColumn("anchor", F.col("anchor").cast("binary"))


def _build_candidate_extractor(anchored: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that extracts candidate ``anchor`` substrings from texts.

    ``text`` is populated only for candidates that still need a full LIKE check.
    """
    length = F.length("anchor")
    reach = F.coalesce(
        *(F.when(length >= min_length, min_length) for min_length in STRIDES)
    )
    with_lengths = anchored.withColumns({"reach": reach, "length": length})
    (shapes,) = with_lengths.agg(
        F.collect_set(F.struct("reach", _encode_anchor_shape()))
    ).first()
    forms = {
        reach: sorted(form for form_reach, form in shapes if form_reach == reach)
        for reach in dict(shapes)
    }
    reaches = sorted(forms) or [0]
    indexed = with_lengths.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), _stride() - 1))
    )
    indexed = indexed.withColumn("gram", _gram_hash("anchor", F.col("offset") + 1))
    if not forms or is_broadcastable(anchored, copies=STRIDES[max(reaches)]):
        shape = F.struct("offset", "length", "anchor_suffices")
        ngram_index = indexed.groupBy("gram").agg(F.collect_set(shape).alias("shapes"))
        return lambda texts: _extract_candidates(
            generate_probes(texts, reaches).join(F.broadcast(ngram_index), "gram")
        )

    prefixes = with_lengths.select(
        _prefix_hash("anchor", F.lit(1)), _encode_anchor_shape()
    )
    hashes = (
        indexed.selectExpr(f"{tagged_hash_sql('gram', 'offset')} AS key")
        .union(prefixes.selectExpr(tagged_hash_sql("head", "form")))
        .union(anchored.select(_anchor_hash()))
    )
    bloom_filter = BitSet.of(
        hashes, "key", hashes.agg(F.approx_count_distinct("key")).first()[0]
    )
    return partial(_extract_filtered_candidates, bits=bloom_filter, forms=forms)


def _extract_filtered_candidates(
    texts: DataFrame, bits: BitSet, forms: Mapping[int, list[int]]
) -> DataFrame:
    """Extract candidate anchors, using the Bloom filter to prune by start, length and value."""
    offsets = _lookup_by_reach({reach: list(range(STRIDES[reach])) for reach in forms})
    hits = bits.with_tags(
        generate_probes(texts, sorted(forms)), "gram", offsets, "offset"
    )
    start = F.col("position") - F.col("offset")
    form = F.col("form")
    prefixes = hits.select(
        "text_id", "text", "reach", start.alias("start"), _prefix_hash("text", start)
    )
    candidates = bits.with_tags(
        prefixes, "head", _lookup_by_reach(forms), "form"
    ).select(
        "text_id",
        F.when(form % 2 == 0, F.col("text")).alias("text"),
        F.substring("text", F.col("start"), F.shiftright(form, 1)).alias("anchor"),
        (form % 2 == 1).alias("anchor_suffices"),
    )
    return bits.thin(candidates.withColumn("key", _anchor_hash()), "key").select(
        "text_id", "text", "anchor"
    )


def generate_probes(texts: DataFrame, reaches: list[int]) -> DataFrame:
    """Explode texts into ``position`` and ``gram`` probes per ``reach`` (a key of ``STRIDES``)."""
    stride, reach = _stride(), F.col("reach")
    last_position = F.when(reach > 0, F.length("text") - reach + stride)
    return (
        texts.withColumn("reach", F.explode(F.lit(reaches)))
        .withColumn(
            "position",
            F.explode(F.sequence(stride, F.greatest(last_position, stride), stride)),
        )
        .withColumn("gram", _gram_hash("text", F.col("position")))
    )


def _extract_candidates(hits: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    return hits.select("text_id", "text", "position", F.inline("shapes")).select(
        "text_id",
        F.when(~F.col("anchor_suffices"), F.col("text")).alias("text"),
        F.substring("text", start, F.col("length")).alias("anchor"),
    )


def _stride() -> Column:
    cases = " ".join(f"WHEN {reach} THEN {stride}" for reach, stride in STRIDES.items())
    return F.expr(f"CASE reach {cases} END")


def _gram_hash(text_col: str, position: Column) -> Column:
    return F.xxhash64(
        "reach", F.substring(text_col, position, F.col("reach") - _stride() + 1)
    )


def _prefix_hash(text_col: str, start: Column) -> Column:
    """Hash ``reach`` bytes from ``start``; all anchors of that reach are at least this long."""
    return F.xxhash64(F.substring(text_col, start, F.col("reach"))).alias("head")


def _encode_anchor_shape() -> Column:
    """Pack an anchor's length into ``form``, with ``anchor_suffices`` in the lowest bit."""
    return (2 * F.col("length") + F.col("anchor_suffices").cast("int")).alias("form")


def _anchor_hash() -> Column:
    return F.xxhash64("anchor", "anchor_suffices")


def _lookup_by_reach(mapping: Mapping[int, list[int]]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("reach") == reach, F.lit(values))
            for reach, values in mapping.items()
        )
    )

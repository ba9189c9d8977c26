"""Exact deduplication with chunk manifests, using only Spark built-in functions.

Texts are split with content-defined chunking, so identical passages produce identical chunks
regardless of offset. A text's manifest (the ``recipe`` column) lists its chunk ids and is about 1%
of its size. A chunk id is a hash verified against the content: each distinct chunk is shuffled once
to detect collisions, and colliding chunks get different variant numbers. Two texts are therefore
equal if and only if their manifests are, and only manifests need to be grouped and joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.llm.documents import document_key, keep_documents, text_or_empty
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import frees_scratch, materialize

# Candidate chunk boundaries fall after a period, a newline, or 1,024 characters without either.
_PIECE_PATTERN = r"(?s)[^.\n]{0,1023}."


def find_exact_duplicates(
    docs: DataFrame, *, chunk_bytes: int = 1024, id_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they match byte for byte; null is treated as empty. Each
    group keeps its largest ``doc_id``, or a null id if it has no other. Repeated rows all count
    toward ``group_size`` and get the same result. Other columns are ignored, and empty input
    returns no rows.

    Args:
        chunk_bytes: Average chunk size in bytes.
        id_bits: Chunk hash width. Fewer bits cause more collisions but do not change the result.
    """
    return _flag_duplicates(docs, chunk_bytes, id_bits).drop("doc")


@frees_scratch
def drop_exact_duplicates(docs: DataFrame, *, chunk_bytes: int = 1024) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and preserving all columns."""
    return keep_documents(docs, _flag_duplicates(docs, chunk_bytes, 64), F.col("kept"))


@frees_scratch
def _flag_duplicates(docs: DataFrame, chunk_bytes: int, id_bits: int) -> DataFrame:
    manifests = materialize(build_chunk_manifests(docs, chunk_bytes, id_bits))
    groups = manifests.groupBy("recipe").agg(
        F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_to_one(manifests, groups, "recipe", "inner").select(
        "doc.doc_id",
        "keep_id",
        "group_size",
        F.col("doc.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "doc",
    )


def content_defined_chunks(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Split each text into content-defined chunks, returning ``doc``, ``text`` and ``chunks``.

    A piece's hash determines whether it ends a chunk, with probability proportional to its length.
    """
    pieces = F.col("pieces")

    def get_chunk_boundary(piece: Column, index: Column) -> Column:
        is_boundary = F.pmod(F.xxhash64(piece), F.lit(chunk_bytes)) < F.octet_length(
            piece
        )
        return F.when(is_boundary | (index == F.size(pieces) - 1), index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.concat_ws("", F.slice(pieces, start + 1, end - start))

    return (
        docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .withColumn("pieces", F.regexp_extract_all("text", F.lit(_PIECE_PATTERN), 0))
        .withColumn("ends", F.array_compact(F.transform(pieces, get_chunk_boundary)))
        .select("doc", "text", F.transform("ends", build_chunk).alias("chunks"))
    )


def build_chunk_manifests(
    docs: DataFrame, chunk_bytes: int = 1024, id_bits: int = 64
) -> DataFrame:
    """Return each row's ``doc`` key, ``text_sha256`` and chunk manifest (``recipe``).

    A manifest holds the ordered chunk ``hashes``, plus ``variants``, which identifies the chunk at
    each position with a hash collision. Manifests are only comparable within a single call.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits)

    chunked_docs = content_defined_chunks(docs, chunk_bytes)
    doc_chunks = chunked_docs.select(
        "doc", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    doc_chunks = doc_chunks.filter(F.col("chunk").isNotNull()).withColumn(
        "hash", hash_chunk(F.col("chunk"))
    )
    chunks_per_hash = (
        doc_chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    )
    colliding_hashes = materialize(
        chunks_per_hash.filter(F.col("count") > 1).select("hash")
    )
    manifests = chunked_docs.select(
        "doc",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", hash_chunk).alias("hashes"),
    )
    if colliding_hashes.isEmpty():
        manifests = manifests.withColumn(
            "variants", F.lit(None).cast("array<array<int>>")
        )
    else:
        manifests = manifests.join(
            _resolve_hash_collisions(doc_chunks, colliding_hashes), "doc", "left"
        )
    return manifests.select(
        "doc", "text_sha256", F.struct("hashes", "variants").alias("recipe")
    )


def _resolve_hash_collisions(
    doc_chunks: DataFrame, colliding_hashes: DataFrame
) -> DataFrame:
    """Return the position and per-hash variant number of each colliding chunk, by document."""
    colliding_chunks = materialize(
        doc_chunks.join(colliding_hashes, "hash", "left_semi").distinct()
    )
    variant_num = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variant_lookup = (
        colliding_chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant_num)
    )
    variants = F.sort_array(F.collect_list(F.array("place", "variant")))
    resolved_chunks = join_to_one(
        colliding_chunks, variant_lookup, ["hash", "chunk"], "inner"
    )
    return materialize(resolved_chunks.groupBy("doc").agg(variants.alias("variants")))

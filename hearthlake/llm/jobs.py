"""Jobs that run the operators on the tables of a corpus directory with production settings.

The directory holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding) as Parquet. Each job
reports on its entire input table, with digests in place of long values, so that two runs are cheap
to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.llm import bpe
from hearthlake.llm.captures import assemble_captures
from hearthlake.llm.documents import read_table
from hearthlake.llm.domains import DomainClassifier, fit_domain_classifier
from hearthlake.llm.exact_dedup import find_exact_duplicates
from hearthlake.llm.mixing import compute_mixing_rates
from hearthlake.llm.neighbors import build_index, nearest_neighbors
from hearthlake.llm.quality_rules import evaluate_quality
from hearthlake.llm.repeated_spans import remove_repeated_spans
from hearthlake.llm.sharding import assign_shards
from hearthlake.llm.simhash import find_near_duplicates
from hearthlake.llm.spelling import spelling_variants, word_occurrences
from hearthlake.llm.token_counts import count_tokens
from hearthlake.llm.url_filters import judge_captures
from hearthlake.llm.warc import read_records, write_archives
from hearthlake.llm.whitening import WhiteningModel, fit_whitening, whiten
from hearthlake.operators.frames import union_all
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import frees_scratch, materialize, resolve_output_folder

# Target proportions of the training mix. Some low-quality and toxic data is kept for model exposure.
MIX_WEIGHTS = {"clean": 0.96, "low_quality": 0.03, "toxic": 0.01}


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer).drop("token_ids")


def encode_with_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count and verification digests."""
    return bpe.encode(docs, tokenizer, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


@frees_scratch
def archive_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files in ``out_dir``, then read them back and report each capture."""
    archive_dir = resolve_output_folder(spark, out_dir, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    metadata_text = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    records = read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.regexp_extract(metadata_text, r"page-id: (-?\d+)", 1)
        .try_cast("bigint")
        .alias("page_id"),
    )
    return _describe_captures(assemble_captures(records))


def _describe_captures(captures: DataFrame) -> DataFrame:
    payload_record = F.coalesce("original", "response")
    pages = materialize(
        captures.select(
            F.get("metadata", 0)["page_id"].alias("page_id"),
            *(
                payload_record[name].alias(name)
                for name in ("payload_bytes", "payload_digest")
            ),
            "response.record_type",
            payload_record["record_id"].alias("stored_in"),
        )
    )
    responses = pages.filter("record_type = 'response'")
    original_pages = responses.selectExpr("stored_in", "page_id AS refers_to")
    revisits = join_to_one(
        pages.filter("record_type = 'revisit'"), original_pages, "stored_in"
    )
    return union_all([responses, revisits]).drop("stored_in")


def capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a crawl's ``captures`` (page_id, url, fetched_at) using its dated ``url_lists``."""
    return classify_capture_urls(
        *(read_table(spark, data_dir, name) for name in ("captures", "url_lists"))
    )


def classify_capture_urls(captures: DataFrame, url_lists: DataFrame) -> DataFrame:
    """Classify each capture against the URL lists as of its fetch time."""
    return judge_captures(captures.select("page_id", "url", "fetched_at"), url_lists)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster id."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the corpus matches ``MIX_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    rates = compute_mixing_rates(
        docs,
        fit_quality_classifier(docs, read_table(spark, data_dir, "labels")),
        MIX_WEIGHTS,
    )
    posterior_cols = {f"p_{name}": F.col("posterior")[name] for name in MIX_WEIGHTS}
    return (
        rates.withColumns(posterior_cols)
        .fillna(0.0, list(posterior_cols))
        .drop("posterior")
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for the ``MIX_WEIGHTS`` domains from 0/1 ``quality`` and ``toxic`` labels."""
    quality, toxic = F.col("quality"), F.col("toxic")
    domain = F.when(toxic == 1, "toxic").when(quality == 0, "low_quality")
    domain = domain.when((quality == 1) & (toxic == 0), "clean")
    return fit_domain_classifier(docs, labels.select("doc_id", domain.alias("domain")))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and report the amount removed per document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_report(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document to one of ``shards`` shards of roughly equal byte size.

    ``grown_shard`` is null because balanced shards are recomputed when the shard count changes.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is suitable for training."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to a much more frequent similar spelling, if any."""
    return spelling_variants(word_occurrences(read_table(spark, data_dir, "documents")))


def neighbor_report(
    spark: SparkSession, data_dir: str, every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is a multiple of ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return nearest_neighbors(build_index(embeddings), queries, k)


def whitening_report(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Whiten each embedding using the top principal components of the full table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whitened_components(embeddings, fit_whitening(embeddings, components))


def whitened_components(
    embeddings: DataFrame, model: WhiteningModel, **extra_cols: Column
) -> DataFrame:
    """Return one row per embedding and 1-based ``component``, with the model's fit statistics.

    Args:
        extra_cols: Additional columns, computed once per row from ``embedding``.
    """
    whitened = whiten(embeddings, model).withColumns(extra_cols)
    explained_variance_ratios = F.lit(model.variances / (model.total_variance or 1))
    return whitened.select(
        "vec_id", *extra_cols, F.posexplode("whitened").alias("axis", "value")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        *extra_cols,
        F.col("value").alias("whitened"),
        explained_variance_ratios[F.col("axis")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

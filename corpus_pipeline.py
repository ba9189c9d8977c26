"""Pipeline that turns raw documents into token ids for a training data mix.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
Every stage except the last returns unmodified rows of ``documents``, including any extra columns.
Null text is treated as empty, text is never truncated, and rows with the same id and text count as
one document. Ties are broken by id, null ids and metadata are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.llm.documents import read_table
from hearthlake.llm.exact_dedup import drop_exact_duplicates
from hearthlake.llm.jobs import MIX_WEIGHTS, encode_with_digests, fit_quality_classifier
from hearthlake.llm.mixing import mix_documents
from hearthlake.llm.quality_rules import drop_low_quality
from hearthlake.llm.simhash import drop_near_duplicates
from hearthlake.sources.scratch import frees_scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains. Never upsample, as that would undo deduplication.

    The domain classifier is trained on the raw corpus, since earlier stages filter out the
    low-quality examples.
    """
    classifier = fit_quality_classifier(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return mix_documents(docs, classifier, MIX_WEIGHTS, max_rate=1.0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute digests of its token ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("bpe_encoding", tokenize),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

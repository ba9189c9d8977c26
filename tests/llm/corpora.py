"""Small synthetic test corpora, with text generated from random syllables."""

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ta re mi on el us ka po li an é ver st in da".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc place copies rate size row point group peers kept words chunk hash bytes high low anchor
    fingerprint root key shard slot unit payload content page fetch ruling time _salt _place
    word n leaf vector cell bits block reach rank score whitened
""".split()


def generate_text(
    seed: object, num_words: int = 80, syllables: tuple[int, int] = (1, 3)
) -> str:
    rng = random.Random(str(seed))
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(*syllables)))
        + rng.choice([" "] * 17 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 40_000)

# Covers nulls in every column; empty, blank and long texts; and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", None, "a"),
    (4, LONG_TEXT, "en", None),
    (5, generate_text("twice"), "de", "b"),
    (5, generate_text("twice"), "de", "b"),
    (6, generate_text("twice"), "en", "a"),
    (7, generate_text("one id"), None, None),
    (7, generate_text("two texts"), "en", "a"),
    (None, generate_text("no id"), "en", "a"),
    (None, generate_text("twice"), "en", "a"),
    (-(2**62), "One\xa0Word 😀\0 É", "fr", "b"),
]


def make_documents_df(spark, values: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, language, source) rows, adding name-conflicting columns."""
    docs_df = make_df(
        spark, "doc_id bigint, text string, lang string, source string", values
    )
    return with_conflicting_columns(docs_df.coalesce(2))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return rows.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def make_embeddings_df(spark, values: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector) rows, adding name-conflicting columns."""
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in values
    ]
    embeddings_df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    return with_conflicting_columns(embeddings_df.coalesce(3))


def make_invalid_vectors(dimensions: int) -> list[tuple]:
    """Return negative-ID rows with null, empty or oversized vectors, or null/non-finite elements."""
    invalid_vectors = [
        [invalid] + [1.0] * (dimensions - 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate([None, [], [1.0] * 5000, *invalid_vectors], start=-100))

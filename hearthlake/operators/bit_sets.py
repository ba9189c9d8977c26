"""Prefiltering rows before a shuffle with a Bloom filter sized by key count."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import is_broadcastable, unique_column_name
from hearthlake.sources.scratch import materialize

# Each key sets three bits of one 64-bit word. At four keys per word the false positive rate is 1%;
# at forty it exceeds 50%, and the filter is no longer worth broadcasting.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 40

# Maximum number of words (one row each) to broadcast.
MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BitSet:
    """A blocked Bloom filter of ``size`` 64-bit words.

    ``words`` holds the non-zero words, or is None if there are too many keys to filter effectively.
    """

    words: DataFrame | None
    size: int

    @classmethod
    def of(cls, rows: DataFrame, hash_column: str, max_keys: int) -> "BitSet":
        """Build a filter from a column containing at most ``max_keys`` 64-bit hashes."""
        size = min(max_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        if max_keys > size * MAX_KEYS_PER_WORD:
            return cls(None, size)
        words = rows.groupBy(_word(hash_column, size))
        return cls(
            materialize(words.agg(F.bit_or(_bits(hash_column)).alias("_bits"))), size
        )

    def thin(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Return all rows whose hash is in the set, plus any false positives."""
        return (
            rows if self.words is None else self._probe(rows, hash_column, found=True)
        )

    def outside(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Return the complement of ``thin``: rows whose hash is definitely not in the set."""
        return (
            rows.limit(0)
            if self.words is None
            else self._probe(rows, hash_column, found=False)
        )

    def with_tags(
        self, rows: DataFrame, hash_column: str, tags: Column, name: str
    ) -> DataFrame:
        """Explode ``tags`` and keep rows whose ``tagged_hash_sql`` hash may be in the set.

        All tags of a hash share a word, so each row needs one lookup regardless of its tag count.
        """
        if self.words is None:
            return rows.withColumn(name, F.explode(tags))
        joined, bits_col = self._with_word(rows, hash_column)
        mask = _bits(tagged_hash_sql(hash_column, name))
        exploded = joined.withColumn(name, F.explode(tags))
        return exploded.filter(F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)).drop(
            bits_col
        )

    def _probe(self, rows: DataFrame, hash_column: str, found: bool) -> DataFrame:
        joined, bits_col = self._with_word(rows, hash_column)
        is_set = (
            F.col(bits_col)
            .bitwiseAND(_bits(hash_column))
            .eqNullSafe(_bits(hash_column))
        )
        return joined.filter(is_set == found).drop(bits_col)

    def _with_word(self, rows: DataFrame, hash_column: str) -> tuple[DataFrame, str]:
        word_col, bits_col = (
            unique_column_name(rows, name) for name in self.words.columns
        )
        keyed = rows.withColumn(word_col, _word(hash_column, self.size))
        return (
            keyed.join(
                F.broadcast(self.words.toDF(word_col, bits_col)), word_col, "left"
            ).drop(word_col),
            bits_col,
        )


def tagged_hash_sql(hash_column: str, tag: str) -> str:
    """Return SQL that mixes an integer ``tag`` into a key's hash, changing only the low bits."""
    return f"({hash_column} ^ (shiftright(({tag} + 1L) * 2654435761L, 11) & {(1 << 18) - 1}))"


def prefilter_by_hashes(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter rows by the materialized ``hashes`` without a shuffle; may keep false positives."""
    (column,) = hashes.columns
    if is_broadcastable(hashes):
        return rows.join(
            F.broadcast(hashes), rows[column] == hashes[column], "left_semi"
        )
    return BitSet.of(hashes, column, hashes.count()).thin(rows, column)


def _word(hash_column: str, size: int) -> Column:
    return F.expr(f"pmod(shiftright({hash_column}, 18), {size})").alias("_word")


def _bits(hash_column: str) -> Column:
    offsets = (f"int(shiftright({hash_column}, {shift}) & 63)" for shift in (0, 6, 12))
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))

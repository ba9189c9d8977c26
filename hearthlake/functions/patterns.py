"""LIKE pattern helpers for substring matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(name: Column) -> Column:
    """Build a LIKE pattern that matches strings containing ``name``.

    In ``name``, ``%`` matches any sequence of characters, ``_`` matches one character, and a
    backslash escapes the next character. Backslashes before ordinary characters are dropped.
    Wildcard-only names just impose a minimum length, and are normalized to one pattern per length.
    """
    is_wildcard_only = name.rlike(r"\A[%_]*\z")
    body = F.when(is_wildcard_only, F.replace(name, F.lit("%"))).otherwise(name)
    pattern = F.concat(F.lit("%"), body, F.lit("%"))
    return F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def extract_literals(pattern: Column) -> Column:
    """Extract and unescape the literal substrings between a pattern's wildcards."""
    literals = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:\\.|[^%_\\])++"), 0)
    return F.transform(
        literals, lambda literal: F.regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def matches_like_pattern(text: Column, pattern: Column) -> Column:
    """Evaluate ``text LIKE pattern`` without backtracking, for a ``contains_pattern`` pattern.

    Spark's LIKE backtracks catastrophically on long strings with several ``%`` wildcards. The
    earliest match of each segment is always sufficient, so each one is wrapped in an atomic group.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_\\]]", r"\\$0")
    translated = F.regexp_replace(escaped, r"(?s)\G((?:\\.|[^_\\])*+)_", "$1.")
    anchored = F.concat(translated, F.lit(r"\z"))
    atomic_groups = F.regexp_replace(
        anchored, r"(?s)\G%((?:\\.|[^%\\])*+)", "(?>.*?$1)"
    )
    return F.rlike(text, F.concat(F.lit(r"(?s)\A"), atomic_groups))

"""Evaluate captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log with ``list_name``, ``pattern``, ``action``, ``effective_at`` and
optionally ``expires_at``. A pattern is a host with an optional path. It also matches subdomains and
subpaths, on label and segment boundaries only. The action is ``block``, ``allow`` or ``remove``. An
entry is valid until it expires or is superseded by a later entry for the same list and pattern.

The as-of join sorts intervals and captures together and forward-fills the latest interval. This
avoids joining a hot host's captures to all of its entries or concentrating them in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import union_all, unique_column_name
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import (
    max_before,
    min_before,
    with_running_aggregates,
)
from hearthlake.sources.scratch import frees_scratch, materialize

# Ordered from least to most strict. The strictest action wins ties.
ACTIONS = ["remove", "allow", "block"]

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_SCHEME_AND_USER = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_AND_PATH = rf"{_SCHEME_AND_USER}(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"

# Percent-escapes that are safe to decode: everything except control characters and delimiters.
_PLAIN_ASCII = "2[02de]|3[0-9ce]|[46][1-9a-f]|5[0-9aef]|60|7[0-9a-e]"
_UTF8_BYTE = "[c-f][0-9a-f]%[89ab]|(?<=%[89a-f][0-9a-f]%)[89ab][0-9a-f]"
_OTHER_ESCAPES = f"%(?!{_PLAIN_ASCII}|{_UTF8_BYTE})"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern``, ``list_name`` and ``action`` with a ``[valid_from, valid_to)`` interval.

    Times are epoch microseconds. A null ``effective_at`` means no lower bound, and a null
    ``valid_to`` means no upper bound. Entries are deduplicated, and those with no host or an
    unknown action are dropped. A null ``list_name`` is treated as a list of its own.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    labels, segments = _parse_url(F.col("pattern"))
    normalized = entries.select(
        _build_pattern(labels, segments).alias("pattern"),
        F.col("list_name").cast("string"),
        F.coalesce(_to_epoch_micros(F.col("effective_at")), F.lit(_EARLIEST)).alias(
            "valid_from"
        ),
        F.array_position(F.lit(ACTIONS), F.lower(F.trim("action"))).alias("strictness"),
        F.coalesce(_to_epoch_micros(expiry), F.lit(_LATEST)).alias("expiry"),
    ).filter("strictness > 0 AND pattern NOT RLIKE '^(/|$)'")
    keys = ["pattern", "list_name"]
    strictest = F.max(F.struct("strictness", "expiry")).alias("entry")
    changes = with_running_aggregates(
        normalized.groupBy(*keys, "valid_from").agg(strictest),
        [*keys, F.desc("valid_from")],
        replaced_at=min_before(F.col("valid_from"), keys),
    )
    return changes.filter("entry.strictness > 1").select(
        *keys,
        F.element_at(F.lit(ACTIONS), F.col("entry.strictness").cast("int")).alias(
            "action"
        ),
        "valid_from",
        F.nullif(F.least("replaced_at", "entry.expiry"), F.lit(_LATEST)).alias(
            "valid_to"
        ),
    )


@frees_scratch
def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``kept`` flag and the ``action``, ``list_name`` and ``pattern`` of the best match.

    Among the entries that match ``url`` and are valid at ``fetched_at``, precedence goes to the
    longest host, then the longest path, then block over allow. Matching ignores scheme, user, port,
    query, case and redundant percent-encoding. Backslashes are treated as slashes, and hosts are
    compared as punycode. There is no URL length limit.

    Unmatched captures, including those with a null or hostless URL, are kept with null entry
    columns. A null ``fetched_at`` is evaluated against open-ended entries only. Each input row,
    including duplicates, produces one output row with its other columns preserved; existing columns
    with one of the four output names are overwritten. If ``entries`` is empty, every capture is
    kept. If ``captures`` is empty, so is the result.
    """
    intervals = materialize(build_validity_intervals(entries))
    key = unique_column_name(captures, "fetch")
    match_col = unique_column_name(captures, "ruling")
    time = F.coalesce(_to_epoch_micros(F.col("fetched_at")), F.lit(_LATEST))
    keyed = captures.withColumn(
        key, F.struct(F.col("url").alias("url"), time.alias("time"))
    )
    matches = _as_of_join(
        _find_candidate_matches(keyed.select(F.col(key).alias("fetch")), intervals),
        intervals,
    )
    precedence = F.struct("labels", "segments", "action", "list_name", "pattern")
    best_matches = matches.groupBy(F.col("fetch").alias(key)).agg(
        F.max(precedence).alias(match_col)
    )
    joined = join_to_one(keyed, materialize(best_matches), key)
    entry_cols = {
        name: F.col(match_col)[name] for name in ("action", "list_name", "pattern")
    }
    is_allowed = ~entry_cols["action"].eqNullSafe("block")
    return joined.withColumns({"kept": is_allowed, **entry_cols}).drop(key, match_col)


def _find_candidate_matches(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per fetch, matching pattern and list, regardless of validity period."""
    host = F.substring_index("pattern", "/", 1)
    max_depths = intervals.agg(
        F.max(F.size(F.split(host, r"\."))), F.max(F.size(F.split("pattern", "/")) - 1)
    ).first()
    labels, segments = _parse_url(F.col("fetch.url"))
    candidates = fetches.distinct().withColumns({"host": labels, "path": segments})
    for depth_col, parts_col, max_depth in zip(
        ("labels", "segments"), ("host", "path"), max_depths
    ):
        depths = F.sequence(F.lit(0), F.least(F.size(parts_col), F.lit(max_depth or 0)))
        candidates = candidates.withColumn(depth_col, F.explode(depths))
    host_suffix = F.slice("host", F.size("host") - F.col("labels") + 1, F.col("labels"))
    pattern = _build_pattern(host_suffix, F.slice("path", 1, F.col("segments")))
    candidates = (
        candidates.filter("labels > 0")
        .withColumn("pattern", pattern)
        .drop("host", "path")
    )
    lookup = intervals.groupBy("pattern").agg(
        F.collect_set(F.struct("list_name")).alias("lists")
    )
    matched = join_to_one(candidates, materialize(lookup), "pattern", "inner")
    return materialize(matched.select(*candidates.columns, F.inline("lists")))


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep candidates that fall in an interval for their pattern and list, adding its ``action``."""
    keys = ["pattern", "list_name"]
    interval = F.struct("valid_from", "valid_to", "action").alias("opened")
    interval_starts = intervals.select(
        *keys, F.col("valid_from").alias("time"), interval
    )
    events = union_all(
        [interval_starts, candidates.withColumn("time", F.col("fetch.time"))]
    )
    order_by = [*keys, "time", F.asc_nulls_first("fetch")]
    filled = with_running_aggregates(
        events, order_by, latest=max_before(F.col("opened"), keys)
    )
    return filled.filter(
        "`fetch` IS NOT NULL AND latest IS NOT NULL"
        " AND (latest.valid_to IS NULL OR `time` < latest.valid_to)"
    ).select(*candidates.columns, "latest.action")


def _to_epoch_micros(timestamp: Column) -> Column:
    return F.unix_micros(timestamp.cast("timestamp"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into normalized host labels and path segments."""
    url = F.lower(F.replace(F.coalesce(url, F.lit("")), F.lit("\\"), F.lit("/")))
    escaped = F.replace(
        F.regexp_replace(url, _OTHER_ESCAPES, "%25"), F.lit("+"), F.lit("%2b")
    )
    decoded = F.lower(F.url_decode(escaped))
    host, path = (F.regexp_extract(decoded, _HOST_AND_PATH, group) for group in (1, 2))
    segments = F.filter(
        F.split(F.trim(path), "/"), lambda segment: ~segment.isin("", ".")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    host = F.udf(_ascii_host, "string", useArrow=True)(host)
    labels = F.filter(F.split(host, r"\."), lambda label: ~label.isin("", "*"))
    return labels, F.when(path.contains(".."), resolved).otherwise(segments)


def _ascii_host(host: str) -> str:
    """IDNA-encode a host for lookup, leaving labels that cannot be encoded unchanged."""

    def encode_label(label: str) -> str:
        try:
            return label.encode("idna").decode()
        except UnicodeError:
            return label

    return host if host.isascii() else ".".join(map(encode_label, host.split(".")))

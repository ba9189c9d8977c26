"""Shards of equal size and similar metadata, cut by a k-d tree in built-in functions alone.

All nodes of a level are split together. A node picks the dimension in which it is widest compared
with the whole corpus, and is cut at the exact median by bytes along it: a weighted histogram finds
the bin that holds the median, and only that bin is sorted. A node that owes an odd number of leaves
is cut in that proportion instead. Only a few numbers per document take part; texts move only when
the shards are written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthlake.llm.documents import document_key, text_or_empty, with_decisions
from hearthlake.operators.frames import unique_column_name
from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import (
    count_before,
    number_rows,
    with_running_aggregates,
    sum_before,
)
from hearthlake.sources.scratch import frees_scratch, materialize

# A histogram has this many bins per step of a coordinate. Each whole coordinate, such as one
# source, is divided further by the first bits of the hash that breaks ties.
_BINS_PER_STEP = 64
_TIE_BITS = 6


def assign_shards(docs: DataFrame, **options) -> DataFrame:
    """For each row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and its ``slot`` from 0 on.

    The size is the text's bytes plus 1, so null and empty texts weigh 1. Each cut misses the
    balance by at most half the document or group of copies at the median; a document larger than
    a shard can leave others empty. Equal texts stay together if they fit in an average shard; a
    larger flood of copies is parted by id. Null metadata sorts first, and ties are broken by the
    text, so a hot source spreads over as many shards as it fills. Repeated rows and null ids each
    get a slot. Other columns are ignored; an empty table gives no rows.

    Options:
        target_bytes (1 GiB): Nodes are split until their leaves average no more than this.
        shards: The number of leaves, to use instead of ``target_bytes``.
        dimensions (lang, source): Columns to cut along, besides the size. Integers are measured
            on a log scale, other values by their place in sorted order.
    """
    return _compute_shard_assignments(docs, **options).select(
        "doc.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Write each document once to the new ``folder``, as a Parquet file per shard in slot order.

    The subfolders are named ``shard=N``, with an underscore added if ``docs`` has such a column.
    """
    place, shard, slot = (
        unique_column_name(docs, name) for name in ("place", "shard", "slot")
    )
    first = F.min(F.struct("shard", "slot")).alias("decision")
    placed = with_decisions(
        docs,
        _compute_shard_assignments(docs, **options).groupBy("doc").agg(first),
        place,
    )
    placed = placed.withColumns(
        {shard: F.col(place)["shard"], slot: F.col(place)["slot"]}
    )
    ordered = placed.drop(place).repartition(shard).sortWithinPartitions(shard, slot)
    ordered.write.partitionBy(shard).parquet(folder)


@frees_scratch
def _compute_shard_assignments(
    docs: DataFrame,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    dimensions: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    if target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("target_bytes and shards must be positive")
    rows = materialize(
        docs.select(
            document_key().alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            *(F.col(name).alias(f"dimension_{i}") for i, name in enumerate(dimensions)),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    shards = shards or -(-total // target_bytes)
    axes = [*(f"dimension_{i}" for i in range(len(dimensions))), "size"]
    rows = materialize(_with_coordinates(rows, axes))
    spans = rows.agg(*(_axis_range(axis) for axis in range(len(axes)))).first()
    rows = _with_colocation_key(rows, total / shards)

    units = rows.groupBy("unit").agg(
        F.sum("size").alias("size"), F.min("point").alias("point")
    )
    units = units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(materialize(units), spans)
    placed = materialize(
        join_to_one(rows, units.select("unit", "shard"), "unit", "inner")
    )
    placed = placed.select("doc", "row", "size", "text_crc32", "shard")
    return with_running_aggregates(
        placed, ["shard", "doc", "row"], slot=count_before(["shard"])
    )


def _with_coordinates(stored: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``point``: the row's coordinates along the given columns."""
    rows, coordinates = stored, []
    for axis in axes:
        if isinstance(rows.schema[axis].dataType, IntegralType):
            value = F.col(axis).cast("double")
            coordinates.append(
                F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))
            )
            continue
        value = F.struct(axis).alias("value")
        values = stored.select(value)
        places = number_rows(values.distinct(), ["value"], f"{axis}_place")
        rows = join_to_one(
            rows.select("*", value), places, "value", "inner", skewed_like=values
        )
        rows = rows.drop("value", axis)
        coordinates.append(F.col(f"{axis}_place").cast("double"))
    return rows.withColumn("point", F.array(*coordinates))


def _with_colocation_key(rows: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add ``unit``, which is equal in rows that have to stay together.

    The rows of a heavy group share a point instead, so only a cut through the group parts them.
    """
    rows = rows.withColumn("text_hash", F.col("doc.text_hash"))
    groups = rows.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.min("point").alias("at")
    )
    heavy = materialize(groups.filter(F.col("size") > max_group_bytes).drop("size"))
    member = F.when(F.col("at").isNotNull(), F.struct("doc.doc_id", "row")).alias(
        "member"
    )
    return join_to_one(rows, heavy, "text_hash").withColumns(
        {"unit": F.struct("text_hash", member), "point": F.coalesce("at", "point")}
    )


def _axis_range(axis: int) -> Column:
    return F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])


def _split_nodes(units: DataFrame, spans: Sequence[float | None]) -> DataFrame:
    """Move each unit from its node, which owns ``leaves`` shards from ``shard`` on, to a child."""
    widths = F.array(
        *(_axis_range(axis) / (span or 1) for axis, span in enumerate(spans))
    )
    widest = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    nodes = units.groupBy("shard").agg(
        F.sum("size").alias("total"), widest.alias("axis")
    )
    position = F.struct(F.col("point")[F.col("axis")].alias("along"), "unit")
    lined_up = join_to_one(units, materialize(nodes), "shard", "inner")
    medians = _compute_node_medians(lined_up.withColumn("position", position))
    leaves = F.col("leaves")
    lower = F.shiftright("leaves", 1)
    median = F.col("median")
    is_upper = F.when(F.col("goes_up"), position >= median).otherwise(position > median)
    return join_to_one(units, medians, "shard", "inner").select(
        "unit",
        "size",
        "point",
        (F.col("shard") + F.when(is_upper, lower).otherwise(0)).alias("shard"),
        F.when(is_upper, leaves - lower).otherwise(lower).alias("leaves"),
    )


def _compute_node_medians(units: DataFrame) -> DataFrame:
    """Per node, its ``axis``, the position of the ``median`` unit and whether that ``goes_up``."""
    share = F.shiftright("leaves", 1) / F.col("leaves")
    before = F.col("before")
    size, total = F.col("size"), F.col("total")
    holds_cut = (before / total <= share) & (share < (before + size) / total)
    in_node = sum_before(size, ["shard"])

    binned = units.withColumn("bin", _position_to_bin(F.col("position")))
    histogram = binned.groupBy("shard", "leaves", "total", "bin").agg(
        F.sum(size).alias("size")
    )
    bins = with_running_aggregates(histogram, ["shard", "bin"], before=in_node).filter(
        holds_cut
    )
    bins = materialize(bins.select("shard", "bin", before.alias("below")))
    near = materialize(
        join_to_one(binned.drop("unit", "point"), bins, ["shard", "bin"], "inner")
    )
    weighed = with_running_aggregates(near, ["shard", "position"], in_bin=in_node)
    found = weighed.withColumn("before", F.col("below") + F.col("in_bin")).filter(
        holds_cut
    )
    goes_up = ((before + size / 2) / total >= share).alias("goes_up")
    return materialize(
        found.select("shard", "axis", F.col("position").alias("median"), goes_up)
    )


def _position_to_bin(position: Column) -> Column:
    """A number that never falls as the position rises."""
    along, ties = position["along"], 1 << _TIE_BITS
    by_hash = F.shiftright(position["unit"]["text_hash"], 64 - _TIE_BITS) + ties // 2
    part = F.when(along == F.floor(along), by_hash).otherwise(ties)
    return F.floor(along * _BINS_PER_STEP) * (ties + 1) + part

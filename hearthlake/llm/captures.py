"""Assemble the WARC records of each HTTP exchange into one nested row.

Records of the same capture reference each other through ``concurrent_to`` and may span files.
Link direction varies by crawler, so links are followed both ways and for up to two hops, such as
from metadata to request to response. Links are resolved using ids only, so each payload is
shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.joins import join_to_one
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.sources.scratch import frees_scratch, materialize

# Record types that define a capture, and types that are attached to one.
MAIN_TYPES = ("response", "revisit", "resource")
ATTACHED_TYPES = ("request", "metadata")


@frees_scratch
def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group WARC records into one row per capture.

    Returns ``capture_id``, ``response``, ``original``, ``requests``, ``metadata`` and ``part``.
    Nested records keep all columns of ``records`` regardless of name, so drop the payload first if
    it is not needed. ``original`` is the response that a revisit refers to, if present.

    A request or metadata record with no linked response becomes its own capture with a null
    ``response``. One linked to several is assigned by fewest hops, then lowest id. Records are
    deduplicated by id, and a null id is replaced with a hash of the record. Other record types,
    such as ``warcinfo``, are dropped. Empty input returns no rows.

    Args:
        records: Must include ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``.
        records_per_row: A capture with more request and metadata records than this is split into
            rows of about this size, so skew cannot overload a row or task and no records are lost.
            ``part`` numbers the rows. The response is in part 0, the only part of unsplit captures.
    """
    if records_per_row < 1:
        raise ValueError("records_per_row must be at least 1")
    record = F.struct("*")
    keyed_records = records.filter(
        F.col("record_type").isin(*MAIN_TYPES, *ATTACHED_TYPES)
    ).select(
        F.coalesce("record_id", F.sha2(F.to_json(record), 256)).alias("id"),
        record.alias("record"),
    )
    all_records = materialize(keyed_records)
    is_main = F.col("record.record_type").isin(*MAIN_TYPES)
    main_records = all_records.filter(is_main)
    attached_records = all_records.filter(~is_main)

    assignments = _split_large_captures(
        _resolve_capture_ids(all_records, main_records, attached_records),
        records_per_row,
    )
    assigned_records = _deduplicate_records(attached_records).join(
        assignments, "id", "left"
    )
    # Record ids never contain a newline, so an overflow part's join key cannot match a main record.
    row_id = F.concat_ws(
        "\n", F.coalesce("capture_id", "id"), F.nullif("part", F.lit(0))
    )
    attachments = assigned_records.groupBy(row_id.alias("id")).agg(
        *(F.min(name).alias(name) for name in ("capture_id", "part")),
        *(
            _collect_records_of_type(record_type).alias(record_type)
            for record_type in ATTACHED_TYPES
        ),
    )
    return (
        _deduplicate_records(main_records)
        .join(_resolve_revisit_originals(main_records), "id", "left")
        .join(attachments, "id", "full")
        .select(
            F.coalesce("capture_id", "id").alias("capture_id"),
            F.col("record").alias("response"),
            "original",
            F.coalesce("request", F.array()).alias("requests"),
            F.coalesce("metadata", F.array()).alias("metadata"),
            F.coalesce("part", F.lit(0)).alias("part"),
        )
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return top_n_per_group(records, ["id"], ["record.record_type", "record.refers_to"])


def _collect_records_of_type(record_type: str) -> Column:
    collected = F.collect_list(
        F.when(F.col("record.record_type") == record_type, F.struct("id", "record"))
    )
    return F.array_sort(
        collected, lambda a, b: F.when(a["id"] < b["id"], -1).otherwise(1)
    )["record"]


def _resolve_capture_ids(
    all_records: DataFrame, main_records: DataFrame, attached_records: DataFrame
) -> DataFrame:
    """Map ``id`` to ``capture_id`` for each attached record linked to a main record."""
    references = all_records.select(
        "id", F.explode("record.concurrent_to").alias("other")
    )
    links = references.union(references.select("other", "id"))
    direct_links = links.join(
        main_records.selectExpr("id AS other"), "other", "left_semi"
    )
    direct_links = materialize(
        direct_links.groupBy("id").agg(F.min("other").alias("capture_id"))
    )
    unmatched_ids = materialize(
        attached_records.select("id").join(direct_links, "id", "left_anti").distinct()
    )
    if unmatched_ids.isEmpty():
        return direct_links
    two_hop_links = links.join(unmatched_ids, "id", "left_semi").join(
        direct_links.toDF("other", "capture_id"), "other"
    )
    return direct_links.union(two_hop_links.groupBy("id").agg(F.min("capture_id")))


def _split_large_captures(capture_ids: DataFrame, records_per_row: int) -> DataFrame:
    """Assign each record of an oversized capture a ``part`` by hash; other records get null."""
    num_parts = F.ceil(F.count("*") / records_per_row).alias("parts")
    large_captures = materialize(
        capture_ids.groupBy("capture_id").agg(num_parts).filter("parts > 1")
    )
    part = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    return join_to_one(capture_ids, large_captures, "capture_id").select(
        "id", "capture_id", part
    )


def _resolve_revisit_originals(main_records: DataFrame) -> DataFrame:
    """Return the ``original`` response of each revisit, keyed by the revisit's ``id``."""
    record_type = F.col("record.record_type")
    revisits = main_records.filter(record_type == "revisit").groupBy("id")
    revisits = materialize(revisits.agg(F.min("record.refers_to").alias("refers_to")))
    referenced_ids = revisits.selectExpr("refers_to AS id").distinct()
    responses = _deduplicate_records(
        main_records.filter(record_type != "revisit").join(
            referenced_ids, "id", "left_semi"
        )
    )
    matched_revisits = join_to_one(
        revisits, responses.toDF("refers_to", "original"), "refers_to", "inner"
    )
    return matched_revisits.select("id", "original")

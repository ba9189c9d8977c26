"""Read and write WARC 1.1 archives (ISO 28500) on any file system supported by Spark."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlake.llm.documents import SLICE_BYTES, slice_batches
from hearthlake.operators.joins import join_to_one
from hearthlake.sources import filesystem
from hearthlake.sources.scratch import materialize, scratch_scope

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, declared_digest string, http_head string, "
    "payload binary"
)

# WARC format constants.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_PREFIX = "WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

_EPOCH = datetime.fromtimestamp(0, UTC)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    fetched_at: str | None = None,
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> None:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new ``output_dir``, one file per task.

    Each page produces a request, a response and a metadata record containing its id, each
    compressed separately. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id stores the payload, and the others get a revisit record that references
    its response.

    A null html is written as empty and a null url as ``about:blank``. A null id is omitted and
    sorts first. Record ids are deterministic, so a retried task writes identical bytes and
    duplicate rows are read back as one capture. Other columns are ignored, empty input yields no
    records, and pages are never truncated. The output directory is published only once complete,
    so an interrupted write is safe to rerun.

    Args:
        fetched_at: Name of the timestamp column used as the record date. The epoch is used if
            the argument is omitted or the value is null.
    """
    if filesystem.exists(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    micros = F.unix_micros(fetched_at) if fetched_at else F.lit(None).cast("bigint")
    hashed_pages = pages.select(
        F.struct(
            F.col("page_id").alias("page_id"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            F.coalesce(micros, F.lit(0)).alias("micros"),
        ).alias("page"),
        # SHA-1, the usual WARC digest, is not collision-resistant enough for deduplication.
        F.sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    with scratch_scope():
        is_large = F.length("payload") >= min_revisit_bytes
        digests = materialize(
            hashed_pages.withColumn("is_large", is_large).drop("payload")
        )
        groups = digests.where("is_large").groupBy("content")
        digest_counts = groups.agg(
            F.max("page").alias("original"), F.count("*").alias("copies")
        )
        originals = materialize(digest_counts.where("copies > 1").drop("copies"))

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "payload"):
                captures = (_build_capture_records(**row) for row in batch.to_pylist())
                compressed = [
                    b"".join(
                        gzip.compress(record, compression_level, mtime=0)
                        for record in records
                    )
                    for records in captures
                ]
                yield pa.record_batch({"value": [data[:-1] for data in compressed]})

        # The text writer commits files safely but appends a separator to each row. Use it as the
        # last byte of the metadata record's gzip trailer, which is 0 for records under 16 MiB.
        archive_df = join_to_one(
            hashed_pages, originals, "content", skewed_like=digests
        )
        archive_df = archive_df.mapInArrow(serialize, "value binary")
        _publish_files(archive_df, output_dir)


def _publish_files(df: DataFrame, output_dir: str) -> None:
    """Stage the archives in a sibling directory, then move it to ``output_dir`` in one rename."""
    spark = df.sparkSession
    parent = filesystem.qualify_path(spark, output_dir).rpartition("/")[0]
    staging = filesystem.OwnedFolder(spark, parent, "_unfinished-archives")
    try:
        df.select(F.col("value").cast("string")).write.text(
            staging.path, "none", lineSep="\0"
        )
        for name in filesystem.list_names(spark, staging.path):
            if (path := f"{staging.path}/{name}").endswith(".txt"):
                filesystem.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")
        filesystem.rename(spark, staging.path, output_dir)
    finally:
        staging.remove()


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``.warc.gz`` and ``.warc`` files into one ``RECORD_SCHEMA`` row per record.

    For HTTP records, ``payload`` is the body after ``http_head``; otherwise it is the whole block.
    Each file is streamed through a single task, regardless of size. A corrupt or truncated record
    fails the job with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_chunks(pattern: str) -> DataFrame:
        return spark.read.text(
            input_dir, lineSep=_VERSION_PREFIX, pathGlobFilter=pattern
        ).select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            F.col("value").cast("binary").alias("piece"),
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "piece")
            for row in batch.to_pylist()
        )
        records, batch_bytes = [], 0
        for file_path, file_rows in groupby(rows, itemgetter("file")):
            for record in _parse_file(file_path, map(itemgetter("piece"), file_rows)):
                records.append(record)
                if (
                    batch_bytes := batch_bytes + len(record["payload"]) + 500
                ) > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Spark splits uncompressed files across tasks, so regroup their chunks and restore the order.
    uncompressed = (
        read_chunks("*.warc").repartition("file").sortWithinPartitions("file", "place")
    )
    records = (
        read_chunks("*.warc.gz")
        .union(uncompressed)
        .drop("place")
        .mapInArrow(parse, RECORD_SCHEMA)
    )
    return records.withColumn("date", F.try_to_timestamp("date"))


def _build_capture_records(
    page: dict, content: str, payload: bytes, original: dict | None
) -> list[bytes]:
    uri = _target_uri(page)
    response_id = _record_id(page, content, "response")
    host, _, path = uri.partition("//")[2].partition("#")[0].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host.rpartition('@')[2]}\r\n\r\n"
    response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if original not in (None, page):
        payload = b""
        response_fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, content, "response"),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": _date(original),
        }
    common = {"WARC-Date": _date(page), "WARC-Target-URI": uri}

    def build_concurrent_fields(kind: str) -> dict[str, str]:
        record_id = _record_id(page, content, kind)
        return {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Concurrent-To": response_id,
        }

    def build_record(fields: dict[str, str], content_type: str, block: bytes) -> bytes:
        fields = {
            **fields,
            **common,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE

    return [
        build_record(
            build_concurrent_fields("request"),
            "application/http;msgtype=request",
            request.encode(),
        ),
        build_record(
            response_fields,
            "application/http;msgtype=response",
            response.encode() + payload,
        ),
        build_record(
            build_concurrent_fields("metadata"),
            "application/warc-fields",
            metadata.encode(),
        ),
    ]


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URI_PUNCTUATION)


def _date(page: dict) -> str:
    return f"{_EPOCH + _EPOCH.resolution * page['micros']:%Y-%m-%dT%H:%M:%S.%fZ}"


def _record_id(page: dict, content_hash: str, kind: str) -> str:
    name = f"{kind} {page['page_id']} {page['micros']} {content_hash} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_file(file_path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from a file split on the version prefix, which may also occur in a payload."""
    buffer = bytearray()
    for i, chunk in enumerate(chunks):
        buffer += _VERSION_PREFIX.encode() + chunk if i else chunk
        while (header_size := buffer.find(_BLANK_LINE)) >= 0:
            fields = _parse_fields(buffer[:header_size].decode(errors="replace"))
            length = fields.get("content-length", [""])[0]
            if not buffer.startswith(b"WARC/") or not length.isdecimal():
                raise ValueError(
                    f"{file_path} has a damaged record: {bytes(buffer[:80])!r}"
                )
            end = header_size + len(_BLANK_LINE) + int(length)
            if len(buffer) < end + len(_BLANK_LINE):
                break
            yield _record_to_row(
                file_path, fields, bytes(buffer[end - int(length) : end])
            )
            del buffer[: end + len(_BLANK_LINE)]
    if buffer.strip():
        raise ValueError(f"{file_path} ends inside a record: {bytes(buffer[:80])!r}")


def _parse_fields(header: str) -> dict[str, list[str]]:
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def _record_to_row(file_path: str, fields: dict[str, list[str]], block: bytes) -> dict:
    def get_field(name: str) -> str | None:
        return fields[name][0].strip("<>") if name in fields else None

    http_header = None
    if (get_field("content-type") or "").lower().startswith("application/http"):
        http_header, _, block = block.partition(_BLANK_LINE)
    return {
        "file": file_path,
        "record_id": get_field("warc-record-id"),
        "record_type": (get_field("warc-type") or "").lower(),
        "target_uri": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "concurrent_to": [
            value.strip("<>") for value in fields.get("warc-concurrent-to", [])
        ],
        "refers_to": get_field("warc-refers-to"),
        "declared_digest": get_field("warc-payload-digest"),
        "http_head": None if http_header is None else http_header.decode("latin-1"),
        "payload": block,
    }

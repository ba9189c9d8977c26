"""Test lossless WARC round trips and capture assembly from arbitrary record layouts."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthlake.llm.captures import assemble_captures
from hearthlake.llm.jobs import archive_report
from hearthlake.llm.warc import read_records, write_archives
from hearthlake.sources import filesystem
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import assert_rows, make_df, rows, settings

# Synthetic pages: one payload mimics a WARC record, and one URL attempts header injection.
EMBEDDED_HEADER_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é😀WARC/1.WARC/1."
)
PAGES = [
    (1, "https://a.example/x?q=1", "é" * 500),
    (9, "https://b.example/ü b\r\nWARC-Type: x", "é" * 500),
    (None, None, "é" * 500),
    (2, "https://a.example/", "x" * 999),
    (3, "https://a.example/", "x" * 999),
    (4, None, None),
    (5, "", EMBEDDED_HEADER_PAYLOAD),
    (6, "no url", LONG_TEXT),
    (6, "no url", LONG_TEXT),
]


def make_pages_df(spark, pages):
    df = make_df(spark, "page_id bigint, url string, html string", pages)
    return with_conflicting_columns(df.coalesce(2))


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_ids: str, block: str = ""
) -> bytes:
    headers = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids),
    ]
    headers += [f"WARC-Record-ID:\r\n <{record_id}>"] * bool(record_id)
    lines = ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", block, "", ""]
    return "\r\n".join(lines).encode()


@pytest.mark.parametrize("values", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_as_response_or_revisit(spark, tmp_path, values):
    make_pages_df(spark, values).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in values[:-1]:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (1, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(archive_report(spark, str(tmp_path)), expected)


def test_many_revisits_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    bodies = [letter * size for letter in "aé" for size in (499, 500, 999, 1000, 1001)]
    html_by_id = {
        page_id: rng.choice(bodies) for page_id in rng.sample(range(-99, 999), 120)
    }
    pages = [
        (page_id, f"https://a.example/{page_id % 7}", html)
        for page_id, html in html_by_id.items()
    ]
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, html in html_by_id.items():
        payload = html.encode()
        canonical_id = max(
            other_id for other_id in html_by_id if html_by_id[other_id] == html
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(archive_report(spark, str(tmp_path)), expected)


def test_interrupted_write_leaves_no_archive_and_can_be_retried(
    spark, out, monkeypatch
):
    def rename_then_fail(*args, rename=filesystem.rename):
        rename(*args)
        raise OSError("simulated stop")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="simulated stop"
    ):
        patched.setattr(filesystem, "rename", rename_then_fail)
        write_archives(make_pages_df(spark, PAGES), out)
    assert not Path(out).exists()
    write_archives(make_pages_df(spark, PAGES), out)
    assert read_records(spark, out).count() == 3 * len(PAGES)


def test_reads_uncompressed_file_across_many_splits(spark, tmp_path):
    blocks = {f"r{i}": "WARC/1.0\r\n" * i for i in range(60)}
    records = (
        make_warc_record("resource", record_id, block=block)
        for record_id, block in blocks.items()
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        actual = rows(read_records(spark, str(tmp_path)), "record_id", "payload")
    assert actual == [
        (record_id, block.encode()) for record_id, block in blocks.items()
    ]


def test_writes_one_gzip_member_per_record_with_correct_headers(spark, out):
    fetched_at = datetime(2024, 2, 29, 23, 59, 59, 7, UTC)
    write_archives(
        make_pages_df(spark, PAGES[6:7]).withColumn("at", F.lit(fetched_at)),
        out,
        fetched_at="at",
    )
    (path,) = Path(out).glob("*.warc.gz")
    remaining, type_headers = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        type_headers.append(decompressor.decompress(remaining).split(b"\r\n")[1])
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert type_headers == [
        b"WARC-Type: request",
        b"WARC-Type: response",
        b"WARC-Type: metadata",
    ]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(EMBEDDED_HEADER_PAYLOAD.encode()).digest()).decode()}"
    response_df = read_records(spark, out).filter("record_type = 'response'")
    expected = [(fetched_at, digest, EMBEDDED_HEADER_PAYLOAD.encode())]
    assert_rows(response_df.select("date", "declared_digest", "payload"), expected)


def test_record_links_resolve_bidirectionally_and_across_files(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "r2"),
    ]
    gzip_records = [
        make_warc_record("response", "r1", "q1", block="one"),
        make_warc_record("metadata", "m1", "q1"),
    ]
    gzip_records += [make_warc_record("response", "r2")] * 2 + [
        make_warc_record("metadata", "m0", "r2", "x")
    ]
    gzip_records += [
        make_warc_record("request", "lost", "nowhere"),
        make_warc_record("resource", None, block="nameless"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records_df = read_records(spark, str(tmp_path)).withColumns(
        {"id": F.lit(1), "record": F.lit(2)}
    )
    captures_df = assemble_captures(records_df)
    assert_rows(
        captures_df.selectExpr(
            "response.payload", "requests.record_id AS ids", "metadata.record_id"
        ),
        [
            (b"one", ["q1"], ["m1"]),
            (b"", [], ["m0", "m2"]),
            (None, ["lost"], []),
            (b"nameless", [], []),
        ],
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_ids = [f"m{i}" for i in range(400)]
    large_capture = [
        make_warc_record("response", "busy"),
        *(
            make_warc_record("metadata", record_id, "busy")
            for record_id in metadata_ids
        ),
    ]
    small_capture = [
        make_warc_record("response", "calm"),
        make_warc_record("request", "q", "calm"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(large_capture + small_capture))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=50
    )
    *split_rows, unsplit_row = captures_df.orderBy("capture_id", "part").collect()
    assert (
        unsplit_row.part,
        unsplit_row.response.record_id,
        unsplit_row.requests[0].record_id,
    ) == (0, "calm", "q")
    assert [(row.capture_id, row.part) for row in split_rows] == [
        ("busy", part) for part in range(8)
    ]
    assert [row.part for row in split_rows if row.response] == [0]
    assert sorted(
        record.record_id for row in split_rows for record in row.metadata
    ) == sorted(metadata_ids)
    assert max(len(row.metadata) for row in split_rows) < 75


def test_truncated_file_error_includes_filename(spark, tmp_path):
    # Synthetic record, deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r", block="0123456789")[:-9]
    )
    with pytest.raises(Exception, match="cut.warc ends inside a record"):
        rows(read_records(spark, str(tmp_path)))

"""End-to-end tests for the corpus jobs and pipeline."""

import random
from datetime import datetime
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from hearthlake.llm import jobs
from hearthlake.llm.documents import read_table
from hearthlake.llm.mixing import compute_mixing_rates
from hearthlake.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, make_df, rows

SQL_FOLDER = Path(jobs.__file__).parent / "sql"
SQL_FILES = sorted(set(SQL_FOLDER.iterdir()) - {SQL_FOLDER / "capture_report.sql"})
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

PERIODIC_TEXT = "ab" * 150 + "!"
REPORT_CASES = {
    "token_count_report": (
        {"limit": 150},
        "n_bytes n_tokens over_limit",
        [(1, 0, 0, False), (2, 301, 151, True)],
    ),
    "near_duplicate_report": (
        {},
        "fingerprint component_id",
        [
            (1, "0" * 16, 1),
            (2, xxhash.xxh64(PERIODIC_TEXT.encode(), seed=42).hexdigest(), 2),
        ],
    ),
    "repeated_span_report": (
        {},
        "n_bytes n_removed n_spans kept_sha256",
        [
            (1, 0, 0, 0, sha256().hexdigest()),
            (2, 301, 300, 1, sha256(b"!").hexdigest()),
        ],
    ),
    "shard_report": (
        {"shards": 1},
        "size text_crc32 law shard slot grown_shard",
        [
            (1, 1, 0, "bytes", 0, 0, None),
            (2, 302, crc32(PERIODIC_TEXT.encode()), "bytes", 0, 1, None),
        ],
    ),
}


@pytest.mark.parametrize("file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, data_root, file):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.execute(file.read_text())
    actual_df = getattr(jobs, file.stem)(spark, str(data_dir))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_rows(actual_df, expected.fetchall())


def test_capture_report_matches_reference_sql(spark, tmp_path):
    rng = random.Random(2)

    def random_host_and_path() -> str:
        return (
            rng.choice(["", "www.", "w.www."])
            + "a.example"
            + rng.choice(["", "/x", "/x/y"])
        )

    def random_date(*alternatives):
        return rng.choice([datetime(2024, 1, rng.randint(1, 9)), *alternatives])

    entries = [
        {"list_name": name, "pattern": random_host_and_path(), "action": action}
        | {"effective_at": random_date(), "expires_at": random_date(None)}
        for name in "ab" * 5
        for action in ("block", "allow", "remove")
    ]
    captures = [
        {
            "page_id": i,
            "url": f"http://{random_host_and_path()}",
            "fetched_at": random_date(),
        }
        for i in range(90)
    ]
    connection = duckdb.connect()
    for name, values in (("captures", captures), ("url_lists", entries)):
        pq.write_table(pa.Table.from_pylist(values), tmp_path / f"{name}.parquet")
        connection.execute(f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet'")
    expected = connection.execute(
        (SQL_FOLDER / "capture_report.sql").read_text()
    ).fetchall()
    assert_rows(jobs.capture_report(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("job", REPORT_CASES)
def test_reports_compute_derived_columns(spark, tmp_path, together, job):
    def check_report(job):
        (options, columns, expected), data_dir = REPORT_CASES[job], str(tmp_path / job)
        make_documents_df(spark, [(1, None), (2, PERIODIC_TEXT)]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        report_df = getattr(jobs, job)(spark, data_dir, **options)
        assert report_df.columns == ["doc_id", *columns.split()]
        assert_rows(report_df, expected)

    together(check_report)


def test_quality_decisions_match_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_report_df = jobs.quality_report(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    decisions = rows(labeled_report_df.filter("NOT base_failed"), "kept", "quality")
    assert len(decisions) > 300 and all(
        kept == bool(quality) for kept, quality in decisions
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id), "en", "a") for doc_id in range(100, 140)
    ]
    # The toxic and malformed texts are synthetic test data.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id)} you worthless fool", "en", "a")
        for doc_id in range(200, 210)
    ]
    noisy_rows = [
        (300, generate_text(1).replace(" ", "$$ ")),
        (301, generate_text(100).replace("ta", "TA")),
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 200)) for doc_id, *_ in clean_rows + toxic_rows
    ] + [(None, 0, 1), (4,)]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS + clean_rows + toxic_rows + noisy_rows
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    input_rows, dropped_ids = rows(docs_df), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs_df = rows(docs_df), materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        rows_after = rows(docs_df)
        assert all(row in input_rows for row in rows_after)
        dropped_ids.append({row[0] for row in rows_before if row not in rows_after})
    assert dropped_ids[:3] == [{1, 2, 3, -(2**62), 300}, {5, None}, {301}]
    assert dropped_ids[3] and dropped_ids[3] <= {doc_id for doc_id, *_ in toxic_rows}
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    digests = rows(docs_df.selectExpr("doc_id", "sha2(text, 256)"))
    assert_rows(encoded_df.select("doc_id", "decoded_sha256"), digests)


def test_mix_meets_toxic_share_target_after_quality_filtering(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    filtered_df = materialize(
        docs_df.join(labels_df.filter("quality = 0"), "doc_id", "left_anti")
    )
    mixed_df = materialize(corpus_pipeline.mix_domains(spark, filtered_df, data_dir))
    scored_df = compute_mixing_rates(
        mixed_df, jobs.fit_quality_classifier(docs_df, labels_df), {}
    )
    ((num_domains, toxic_share),) = rows(
        scored_df.selectExpr(
            "max(size(posterior))", "sum(n_tokens * posterior.toxic) / sum(n_tokens)"
        )
    )
    assert num_domains == 3 and toxic_share == pytest.approx(
        jobs.MIX_WEIGHTS["toxic"], abs=0.001
    )
    clean_df = labels_df.filter("quality = 1 AND toxic = 0")
    assert (
        clean_df.join(mixed_df, "doc_id", "left_anti").count()
        < 0.002 * clean_df.count()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []

"""Test exactly-once request processing as the log grows, in the same or a new output directory."""

from pathlib import Path

import pytest

from hearthlake import open_database
from hearthlake.jobs import changes, streams
from hearthlake.plans.serving import serve_requests
from tests.support import assert_rows, interrupted_at, log, rows

MARKET = {
    "agents": [(1,), (2,), (3,), (4,)],
    "homes": [{"property_id": 1, "agent_id": 1}],
    "sale_transactions": [(10,)],
}


def sales(kind: str) -> list[dict]:
    return log(
        *(
            (kind, {"property_id": property_id, "amount": amount})
            for property_id, amount in SALES
        )
    )


def put(listing_id: int, status: str) -> tuple:
    return "put_listing", {"listing_id": listing_id, "property_id": 1, "status": status}


SALES = [(1, 1.0), (1, 2.0), (99, 3.0), (1, 4.0)]
SALES_TABLE_AND_COLUMNS = "sale_transactions", ["transaction_id", "amount"]

# Four requests per job. Requests 1 and 3 are delivered first, then all four, so 2 arrives late.
CASES = {
    "record_sales": (
        sales("sale"),
        *SALES_TABLE_AND_COLUMNS,
        [(10, None), (11, 1.0), (13, 2.0), (14, 4.0)],
    ),
    "record_financed_sales": (
        sales("financed_sale"),
        "transaction_audit",
        ["tx_id"],
        [(11,), (13,), (14,)],
    ),
    "onboard_properties": (
        log(
            *(
                ("add_property", {"agent_id": agent_id, "price": price})
                for agent_id, price in SALES
            )
        ),
        "homes",
        ["property_id", "price"],
        [(1, None), (2, 1.0), (3, 2.0), (4, 4.0)],
    ),
    "reassign_agents": (
        log(
            *(
                ("reassign_agent", {"agent_id": old_id, "new_agent_id": new_id})
                for old_id, new_id in [(1, 2), (2, 3), (4, 1), (3, 4)]
            )
        ),
        "homes",
        ["agent_id"],
        [(4,)],
    ),
    "enforce_one_active_listing": (
        log(
            put(1, "available"),
            put(1, "sold"),
            put(2, "available"),
            put(3, "available"),
        ),
        "listings",
        ["listing_id", "status"],
        [(1, "sold"), (3, "available")],
    ),
}


@pytest.fixture
def deliver(folder):
    def add_file(landing_dir: Path, requests: list[dict]) -> str:
        landing_dir.mkdir(parents=True, exist_ok=True)
        batch_file = Path(folder(change_requests=requests), "change_requests.parquet")
        (landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet").write_bytes(
            batch_file.read_bytes()
        )
        return str(landing_dir)

    return add_file


@pytest.mark.parametrize("name", CASES)
def test_job_processes_only_new_requests(
    spark, folder, deliver, tmp_path, together, name
):
    def check(name):
        (requests, table, columns, expected), job = CASES[name], getattr(changes, name)
        landing_dir, warehouse_dir, chained_dir = (
            tmp_path / name / subdir for subdir in ("log", "same", "chained")
        )
        source_dir = folder(**MARKET)
        job(
            spark,
            source_dir,
            out_dir=str(warehouse_dir),
            request_log=deliver(landing_dir, requests[::2]),
        )
        full_log = deliver(landing_dir, requests)
        for input_dir, output_dir in (
            (warehouse_dir, chained_dir),
            (source_dir, warehouse_dir),
            (source_dir, warehouse_dir),
        ):
            outcomes_df = job(
                spark, str(input_dir), out_dir=str(output_dir), request_log=full_log
            )
            assert_rows(outcomes_df.select("request_seq"), [(2,), (4,)])
            db = open_database(spark, str(output_dir))
            assert_rows(db[table].select(*columns), expected)
            assert rows(db["rejected_requests"], "request_seq") == [(3,)]

    together(check)


def test_runs_are_numbered_and_resume_after_failure(
    spark, folder, deliver, tmp_path, out
):
    kinds = ["sale", "add_property", "financed_sale", "sale", "delete_buyer"]
    requests = log(*((kind, {"property_id": 1, "agent_id": 1}) for kind in kinds))
    requests[0]["property_id"] = 99
    source_dir = folder(**MARKET)
    landing_dir = deliver(tmp_path / "log", requests[::2])
    with interrupted_at("record_sales"):
        serve_requests(spark, source_dir, out, landing_dir)
    serve_requests(spark, source_dir, out, landing_dir)
    serve_requests(spark, source_dir, out, deliver(tmp_path / "log", requests))
    written_paths = set(Path(out, "data").iterdir())
    assert_rows(
        serve_requests(spark, source_dir, out, landing_dir),
        [
            (1, "sale", 1, "unknown_property", None),
            (2, "add_property", 2, "accepted", 2),
            (3, "financed_sale", 1, "accepted", 11),
            (4, "sale", 2, "accepted", 13),
        ],
    )
    assert set(Path(out, "data").iterdir()) == written_paths


def test_stream_reads_directory_in_place_and_discovers_new_files(
    spark, folder, deliver, out
):
    source_dir = folder(**MARKET)
    landing_dir = Path(source_dir, "change_requests.parquet")
    landing_dir.unlink()
    for batch, expected_seqs in ((sales("sale")[::2], [1]), (sales("sale"), [1, 2, 4])):
        deliver(landing_dir, batch)
        recorded_df = streams.stream_record_sales(spark, source_dir, out_dir=out)
        assert_rows(recorded_df.select("request_seq"), zip(expected_seqs))
    assert not Path(out, "feeds").exists()
    assert changes.record_sales(spark, out).isEmpty()


def test_stream_rejects_overwritten_single_file_source(spark, folder, out):
    source_dir = folder(change_requests=sales("sale")[:1])
    streams.stream_request_volume(spark, source_dir, out_dir=out)
    full_log = Path(folder(change_requests=sales("sale")), "change_requests.parquet")
    Path(source_dir, full_log.name).write_bytes(full_log.read_bytes())
    with pytest.raises(ValueError, match="cannot go on"):
        streams.stream_request_volume(spark, source_dir, out_dir=out)

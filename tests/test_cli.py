"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthlake import cli
from hearthlake.jobs.catalog import JOBS
from tests.support import log


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [entry[0] for entry in entries if len(entry) == 2] == list(JOBS)


def test_run_parses_typed_options_and_saves_result(folder, out):
    sales = [(1, 1, 1, 5.0, date(2020, 1, 1)), (2, 1, 1, 5.0, date(2019, 1, 1))]
    options = ["as_of=2020-01-05", "min_amount=4.5", "--save", out]
    cli.main(["run", "recent_large_sales", folder(sale_transactions=sales), *options])
    assert pq.read_table(out)["transaction_id"].to_pylist() == [1]


def test_run_accepts_previous_job_warehouse_as_input(folder, out, capsys):
    requests_dir = folder(change_requests=log(("delete_property", {"property_id": 41})))
    options = [f"out_dir={out}", f"request_log={requests_dir}/change_requests.parquet"]
    cli.main(["run", "delete_properties", folder(homes=[(41,), (52,)]), *options])
    capsys.readouterr()
    cli.main(["run", "unlisted_properties", out])
    stdout = capsys.readouterr().out
    assert "52" in stdout and "41" not in stdout

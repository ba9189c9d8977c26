"""Daily incremental job that processes requests appended to the log since the previous run."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.changes.agents import reassign_agents
from hearthlake.changes.homes import onboard_properties
from hearthlake.changes.listing_guard import enforce_one_active_listing
from hearthlake.changes.sales import record_financed_sales, record_sales
from hearthlake.changes.serving import current_run
from hearthlake.database import Change
from hearthlake.schema import DECISIONS
from hearthlake.sources.scratch import resolve_output_folder
from hearthlake.sources.warehouse import Warehouse

STAGES = (
    record_financed_sales,
    enforce_one_active_listing,
    record_sales,
    onboard_properties,
    reassign_agents,
)


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_log: str | None = None,
) -> DataFrame:
    """Process pending sale, listing, onboarding and agent reassignment requests.

    Call once per run, either reusing ``out_dir`` or passing the previous one as ``data_dir``. Each
    stage commits its tables, decisions and id counters atomically, so rerunning an interrupted call
    resumes with the pending requests. Rejections are not retried. Returns all decisions to date.

    Args:
        request_log: Parquet directory to read instead of the log in ``data_dir``. It may grow.
    """
    root = resolve_output_folder(spark, out_dir, "serving")
    warehouse = Warehouse(spark, root, data_dir, request_log=request_log)
    for operation in STAGES:
        if not operation.pending(warehouse.database()).isEmpty():
            warehouse.run(warehouse.next_step(operation.__name__), operation)
    run_no = current_run(warehouse.database())
    final_step = warehouse.run(
        f"end_of_run-{run_no}", lambda _: Change(counters={DECISIONS.name: run_no})
    )
    return final_step.db[DECISIONS.name]

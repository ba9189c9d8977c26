"""Ingest the partner feed: homes sent as raw CSV records in ``import_property`` requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.changes.serving import request_handler
from hearthlake.database import Change, Database, Upsert
from hearthlake.functions.csv_records import split_csv_record, try_cast_field
from hearthlake.operators.joins import flag_present, join_to_one
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.request_log import ACCEPTED, IMPORT_PROPERTY, INSERTED, UPDATED
from hearthlake.schema import HOME_RECORD
from hearthlake.sources.scratch import materialize

PARSED_HOMES = "parsed_homes"

# Parsing a request does not mark it as processed, so parsed requests are tracked in their own table.
PARSED_REQUESTS = "parsed_requests"


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``csv_line`` into typed fields and an ``error``. Fields are null on error.

    The error is the first of ``malformed``, ``bad_number`` and ``null_id`` that applies.
    """
    types = HOME_RECORD.types
    raw_fields = {name: F.col("_texts")[i] for i, name in enumerate(types)}
    typed = lines.withColumn(
        "_texts", split_csv_record(F.col("csv_line"), len(types))
    ).withColumns(
        {
            name: try_cast_field(raw_fields[name], data_type)
            for name, data_type in types.items()
        }
    )
    cast_failures = [
        raw_fields[name].isNotNull() & F.col(name).isNull() for name in types
    ]
    error = (
        F.when(F.col("_texts").isNull(), "malformed")
        .when(F.greatest(*cast_failures), "bad_number")
        .when(F.col("property_id").isNull(), "null_id")
    )
    fields = (
        F.when(F.col("error").isNull(), F.col(name)).alias(name) for name in types
    )
    return typed.withColumn("error", error).select(*lines.columns, "error", *fields)


@request_handler(IMPORT_PROPERTY, ledger=PARSED_REQUESTS)
def parse_property_csv(db: Database) -> Change:
    """Append successfully parsed feed records to ``parsed_homes`` and reject the rest."""
    parsed = materialize(parse_records(db.requests(IMPORT_PROPERTY)))
    valid_records = parsed.filter(F.col("error").isNull())
    return Change(
        inserted={
            PARSED_HOMES: valid_records.select("request_seq", *HOME_RECORD.columns)
        },
        outcomes=parsed.select("request_seq", "error", *HOME_RECORD.columns),
        rejected=_get_rejected_records(parsed),
        decided=_with_outcome(parsed),
    )


@request_handler(IMPORT_PROPERTY)
def merge_property_feed(db: Database) -> Change:
    """Upsert the latest valid feed record for each home into the homes table.

    Records that fail to parse or reference an unknown agent are rejected. The outcomes contain the
    ``merge_action`` for each upserted home.
    """
    parsed = materialize(parse_records(db.requests(IMPORT_PROPERTY)))
    is_unknown_agent = F.col("agent_id").isNotNull() & ~F.col("agent_known")
    validated = flag_present(parsed, db.ids("agents"), "agent_known").withColumn(
        "error", F.coalesce("error", F.when(is_unknown_agent, "unknown_agent"))
    )
    merged = materialize(
        get_latest_records(validated.filter(F.col("error").isNull()), db["homes"])
    )
    return Change(
        upserted={"homes": Upsert(merged.drop("merge_action"), ["property_id"])},
        outcomes=merged.select("property_id", "merge_action"),
        rejected=_get_rejected_records(validated),
        decided=_with_outcome(validated),
    )


def get_latest_records(records: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the latest record for each home as a ``homes`` row, with its ``merge_action``.

    Existing homes keep their values for columns that are not in the feed, such as the neighborhood.
    """
    latest = top_n_per_group(records, ["property_id"], [F.desc("request_seq")])
    existing = homes.drop(*HOME_RECORD.columns[1:]).withColumn(
        "merge_action", F.lit(UPDATED)
    )
    merged = join_to_one(
        latest.select(*HOME_RECORD.columns), existing, "property_id", unique=True
    )
    return merged.fillna(INSERTED, ["merge_action"])


def build_merge_report(db: Database, actions: DataFrame) -> DataFrame:
    """Return the merged homes table with the ``merge_action`` for each home."""
    return (
        db["homes"]
        .join(actions, "property_id", "left")
        .fillna("kept", ["merge_action"])
    )


def _get_rejected_records(parsed: DataFrame) -> DataFrame:
    invalid_records = parsed.filter(F.col("error").isNotNull()).drop(
        *HOME_RECORD.columns
    )
    return invalid_records.withColumnRenamed("error", "reason")


def _with_outcome(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("outcome", F.coalesce("error", F.lit(ACCEPTED)))

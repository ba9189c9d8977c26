"""Lossless CSV reading and writing.

Quotes are escaped by doubling and backslashes are literal. An unquoted empty field is null, and a
quoted one is the empty string. Spark's defaults differ on all of these and also trim whitespace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.operators.frames import estimate_input_bytes
from hearthlake.sources.csv_splitting import split_records

MALFORMED_RECORD = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a field as null when it equals ``nullValue``, which defaults to "". This sentinel
# is wrapped in Unicode noncharacters, so it should never match real data.
_NO_NULL_MARKER = "\ufdd0no null marker\ufdd0"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file per partition, each with a header."""
    df.write.mode(mode).options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str,
    *,
    strict: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, mapping columns by position and skipping each file's header.

    Args:
        strict: Fail on records that do not match ``ddl``. If false, their raw text is kept in an
            additional ``malformed_record`` column, which is null for valid records.
        multiline: Allow line breaks in quoted fields. Files too large for one task are then scanned
            for record boundaries first. Disable this to skip that scan.
    """
    schema = ddl if strict else f"{ddl}, {MALFORMED_RECORD} string"
    options = _CSV_OPTIONS | {
        "nullValue": _NO_NULL_MARKER,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED_RECORD,
    }
    reader = spark.read.options(**options, multiLine=multiline).schema(schema)
    df = reader.csv(path)
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    if not multiline or estimate_input_bytes(df) <= max_partition_bytes:
        return df
    file_sizes = dict(
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    small_files = [
        file for file, size in file_sizes.items() if size <= max_partition_bytes
    ]
    if len(small_files) == len(file_sizes):
        return df
    records = split_records(spark, sorted(file_sizes.keys() - small_files))
    parsed = records.select(F.inline(F.array(F.from_csv("record", schema, options))))
    return parsed.union(reader.csv(small_files)) if small_files else parsed

"""Test that splitting a large CSV file across tasks returns the same rows as a single-task read."""

import random

import pytest
from pyspark.sql import functions as F

from hearthlake.sources.csv_files import MALFORMED_RECORD, read_csv, write_csv
from tests.support import assert_rows, make_df, rows, settings

DDL = "id int, a string, b string"


def with_max_partition_bytes(spark, max_bytes: int):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


def test_parses_quoted_newlines_and_field_spanning_multiple_splits(spark, out):
    rng = random.Random(0)
    # Synthetic strings covering every CSV special character.
    tokens = [*',"\\\n\n\r #a', "\r\n", "é😀", "\0", '"\n', '\n"', '1,"x","y"\n']
    texts = [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(900)),
    ]
    records = [
        (i, text, rng.choice(texts))
        for i, text in enumerate([*texts, "a line\n" * 2500])
    ]
    records += [(None, "plain", "text")] * 2000
    write_csv(make_df(spark, DDL, records).coalesce(1), out)
    write_csv(
        make_df(spark, DDL, [(-1, "a small\nfile", None)]).coalesce(1), out, "append"
    )
    with with_max_partition_bytes(spark, 6000):
        parsed_df = read_csv(spark, out, DDL)
        assert_rows(parsed_df, [*records, (-1, "a small\nfile", None)])
        assert parsed_df.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unescaped_quote_does_not_affect_other_records(spark, tmp_path, line_end):
    # The malformed records are synthetic.
    records = [
        '1,5" pipe,x',
        '2,"two\nlines",ends in 5"',
        "",
        "three,a,b",
        "4,a",
        '5,"",',
    ] * 40
    csv_path = tmp_path / "homes.csv"
    csv_path.write_bytes(line_end.join(['id,"a",b', *records]).encode())

    def read_with_malformed_flag():
        parsed_df = read_csv(spark, str(csv_path), DDL, strict=False)
        return parsed_df.withColumn(
            MALFORMED_RECORD, F.col(MALFORMED_RECORD).isNotNull()
        )

    single_task_rows = rows(read_with_malformed_flag())
    assert len(single_task_rows) == 200
    with with_max_partition_bytes(spark, 450):
        assert_rows(read_with_malformed_flag(), single_task_rows)

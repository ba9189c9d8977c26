"""Test that connected component IDs are independent of how the rows are partitioned."""

import random

import pytest
from pyspark.sql import functions as F

from hearthlake.operators.linked_rows import with_component_id
from tests.support import assert_rows, make_df

EDGES_SCHEMA = "a bigint, b bigint"


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(a, b, min(components[a])) for a, b in edges]


@pytest.mark.parametrize("partitions", [1, 7])
def test_components_match_reference_implementation(spark, partitions):
    rng = random.Random(0)
    edges = [(rng.randrange(-100, 200), rng.randrange(-100, 200)) for _ in range(140)]
    edges += [(i, i + 1) for i in range(500, 600)] + [(2**62, 2**62)] * 3
    edges_df = make_df(spark, EDGES_SCHEMA, edges).repartition(partitions)
    assert_rows(
        with_component_id(edges_df, F.col("a"), F.col("b")),
        reference_connected_components(edges),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        with_component_id(make_df(spark, EDGES_SCHEMA, []), F.col("a"), F.col("b")), []
    )

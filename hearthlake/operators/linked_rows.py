"""Group rows into connected components, treating each row as an edge between two ids."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.operators.frames import get_schema_ddl
from hearthlake.operators.graphs import connected_components
from hearthlake.operators.joins import join_to_one
from hearthlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component_id(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Add a ``group`` column with the minimum id in each row's connected component.

    ``src`` and ``dst`` must be non-null integers. Each batch is first contracted locally, like a
    partial aggregate. Only ids that span several local components go on to the distributed
    connected components step.
    """
    edge_rows = rows.withColumn("_ids", F.array(src, dst).cast("array<bigint>"))
    contracted = materialize(
        edge_rows.mapInArrow(
            _contract_batches, f"{get_schema_ddl(edge_rows)}, `group` bigint"
        )
    )
    members = contracted.select(F.explode("_ids").alias("id"), "group")
    group_bounds = members.groupBy("id").agg(
        F.min("group").alias("b"), F.max("group").alias("last")
    )
    shared_ids = materialize(
        group_bounds.filter(F.col("b") != F.col("last")).drop("last")
    )
    if shared_ids.isEmpty():
        return contracted.drop("_ids")
    edges = join_to_one(members.distinct(), shared_ids, "id", "inner").selectExpr(
        "`group` AS a", "b"
    )
    merged = join_to_one(
        contracted, connected_components(edges).toDF("group", "_root"), "group"
    )
    return materialize(
        merged.select(*rows.columns, F.coalesce("_root", "group").alias("group"))
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, endpoints = np.unique(
            batch["_ids"].flatten().to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        parents = np.arange(len(ids))
        while np.ptp(roots := parents[endpoints], axis=1).any():
            np.minimum.at(parents, roots.max(axis=1), roots.min(axis=1))
            while (parents[parents] != parents).any():
                parents = parents[parents]
        yield batch.append_column("group", pa.array(ids[roots[:, 0]]))

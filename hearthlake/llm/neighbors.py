"""Distributed approximate nearest neighbor search by Euclidean distance.

Each vector is assigned to a cell and quantized to a binary code. A query estimates its distance
from each code, and computes the exact distance only if the error bound allows the vector into its
current top k. The query's own cell is searched first. Those results prune the cells that are too
far away, and all remaining cells are searched, so only the error bound can reduce recall.

Cells are split into blocks and their queries into groups, and a task holds one of each at a time.
This spreads skewed cells across tasks, and neither side is collected or broadcast.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.llm.bit_codes import BinaryCodes, Quantizer
from hearthlake.llm.documents import slice_batches
from hearthlake.llm.ragged import Ragged
from hearthlake.llm.vectors import is_finite, to_matrix, most_common_shape
from hearthlake.operators.frames import (
    get_schema_ddl,
    create_empty_df,
    get_shuffle_partitions,
)
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.sources.scratch import frees_scratch, materialize

_NEIGHBOR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLED_PER_CELL = 40
_ROWS_PER_CELL = 1000

# Maximum number of (vector, cell) pairs that a task evaluates at once.
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class NeighborIndex:
    """Vectors with their ``cell`` and code (``entries``), and counts per cell (``cell_sizes``)."""

    quantizer: Quantizer
    entries: DataFrame
    cell_sizes: Mapping[int, int]


def build_index(
    embeddings: DataFrame, max_sample: int = 20_000, seed: int = 0
) -> NeighborIndex:
    """Build a nearest neighbor index from rows of ``vec_id`` and ``embedding``.

    A row is skipped if its id is null, or if its vector is null, empty or zero, contains a null or
    non-finite value, or does not have the most common length. Duplicate rows are all indexed,
    other columns are ignored, and empty input returns an empty index.

    Args:
        max_sample: Maximum number of vectors, sampled by hash, used to fit the centroids. There is
            one centroid per 1,000 rows, capped at one per 40 sampled vectors.
    """
    vectors = _filter_valid_embeddings(embeddings)
    count, dimensions = most_common_shape(vectors)
    vectors = vectors.filter(F.size("vector") == dimensions)
    quantizer = Quantizer(np.zeros((0, 0)), np.zeros((0, 0)))
    if count:
        row_hash = F.xxhash64("vec_id", "vector", F.lit(seed))
        candidates = vectors.filter(
            F.pmod(row_hash, F.lit(count)) < 2 * max_sample + 100
        )
        sample = candidates.orderBy(row_hash).limit(max_sample).toArrow()["vector"]
        num_cells = max(
            1, min(count // _ROWS_PER_CELL, len(sample) // _SAMPLED_PER_CELL)
        )
        sample = (
            to_matrix(sample, dimensions) if len(sample) else np.zeros((1, dimensions))
        )
        quantizer = Quantizer.fit(sample, num_cells, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_vector_matrices(batches, quantizer):
            cell = quantizer.nearest_cells(matrix)
            codes = quantizer.encode(matrix, cell)
            bits = Ragged(
                codes.bits.ravel(), np.arange(len(cell) + 1) * codes.bits.shape[1]
            )
            encoded = {"cell": cell, **codes._asdict(), "bits": bits.to_binary()}
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **encoded}
            )

    ddl = f"{get_schema_ddl(vectors)}, cell bigint, bits binary, radius double, alignment double"
    entries = materialize(vectors.mapInArrow(encode, ddl))
    return NeighborIndex(quantizer, entries, _count_by_cell(entries))


@frees_scratch
def nearest_neighbors(
    index: NeighborIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact distance in double precision, and ties go to the smaller id. Rows with
    the query's own id are excluded; if fewer than ``k`` remain, all are returned. Queries that fail
    the index's validation return no rows. Queries are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored, and empty input on either side returns no rows.

    Args:
        queries: Rows of ``vec_id`` and ``embedding``.
        confidence: Width of the error bound in standard errors. At 2, even a query's k-th true
            neighbor is missed less than 2.5% of the time.
        block_rows: Approximate limit on the vectors, and on the queries, that a task holds at once.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    candidates = create_empty_df(queries.sparkSession, _NEIGHBOR_SCHEMA)
    if index.cell_sizes:
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("vector") == index.quantizer.dimensions
        )
        valid_queries = top_n_per_group(
            valid_queries.toDF("query_id", "vector"), ["query_id"], ["vector"]
        )
        valid_queries = materialize(valid_queries)
        search = partial(
            _search_cells, index, k=k, confidence=confidence, block_rows=block_rows
        )
        own_cell_hits = search(
            valid_queries.withColumn("reach", F.lit(np.inf)), own_cell=True
        )
        own_cell_hits = materialize(_select_top_k(own_cell_hits, k))
        search_radii = own_cell_hits.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS reach"
        )
        bounded_queries = valid_queries.join(search_radii, "query_id", "left").fillna(
            np.inf, ["reach"]
        )
        candidates = own_cell_hits.drop("rank").union(
            search(bounded_queries, own_cell=False)
        )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    output_cols = F.col("vec_id").cast("bigint"), vector.alias("vector")
    return embeddings.filter(is_valid).select(*output_cols)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")


def _count_by_cell(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("cell").count().collect())


def _iter_vector_matrices(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    batch_rows = _PAIR_BATCH_SIZE // (len(quantizer.centers) + 1) + 1
    for batch in slice_batches(batches, "vector", batch_rows * quantizer.dimensions):
        yield batch, to_matrix(batch["vector"], quantizer.dimensions)


def _search_cells(
    index: NeighborIndex,
    queries: DataFrame,
    own_cell: bool,
    k: int,
    confidence: float,
    block_rows: int,
) -> DataFrame:
    """Return each block's top ``k`` neighbors within the query's search radius, ``reach``.

    Searches the query's own cell if ``own_cell`` is true, and all other cells otherwise.
    """
    quantizer = index.quantizer

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_vector_matrices(batches, quantizer):
            probe_mask = quantizer.nearest_cells(matrix)[:, None] == np.arange(
                len(quantizer.centers)
            )
            if not own_cell:
                search_radius = batch["reach"].to_numpy()[:, None]
                probe_mask = ~probe_mask & (
                    quantizer.gaps_to_cells(matrix) <= search_radius
                )
            rows, cells = np.nonzero(probe_mask)
            yield batch.take(rows).append_column("cell", pa.array(cells))

    probes = materialize(
        queries.mapInArrow(route_queries, f"{get_schema_ddl(queries)}, cell bigint")
    )
    # Keep blocks small enough that every partition gets work, regardless of cell skew.
    target_rows = sum(index.cell_sizes.values()) // (
        2 * get_shuffle_partitions(queries.sparkSession)
    )
    num_blocks = _num_blocks(
        index.cell_sizes, min(block_rows, max(target_rows, 10 * k))
    )
    num_groups = _num_blocks(_count_by_cell(probes), block_rows)
    keys = ["cell", "block", "group"]
    grouped_entries = _salt_and_replicate(
        index.entries, ("block", num_blocks), ("group", num_groups)
    ).groupBy(*keys)
    grouped_probes = _salt_and_replicate(
        probes, ("group", num_groups), ("block", num_blocks)
    ).groupBy(*keys)

    def scan(entries: pa.Table, query_group: pa.Table) -> pa.Table:
        return _scan_block(quantizer, entries, query_group, k, confidence)

    return grouped_entries.cogroup(grouped_probes).applyInArrow(scan, _NEIGHBOR_SCHEMA)


def _num_blocks(sizes: Mapping[int, int], max_rows: int) -> Column:
    """Return the number of blocks of up to ``max_rows`` in the row's ``cell``; null if empty."""
    counts = [
        -(-sizes.get(cell, 0) // max_rows) for cell in range(max(sizes, default=0) + 1)
    ]
    return F.nullif(F.get(F.lit(np.array(counts)), F.col("cell").cast("int")), F.lit(0))


def _salt_and_replicate(
    rows: DataFrame, salt: tuple[str, Column], other_salt: tuple[str, Column]
) -> DataFrame:
    """Assign each row one ``salt`` value and replicate it for every ``other_salt`` value."""
    (salt_name, salt_count), (other_name, other_count) = salt, other_salt
    row_hash = F.xxhash64(rows.columns[0], F.spark_partition_id())
    salted = rows.withColumn(salt_name, F.pmod(row_hash, salt_count))
    return salted.withColumn(
        other_name, F.explode(F.sequence(F.lit(0), other_count - 1))
    )


def _scan_block(
    quantizer: Quantizer,
    entries: pa.Table,
    queries: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if entries.num_rows and queries.num_rows:
        cell = entries["cell"][0].as_py()
        ids = entries["vec_id"].to_numpy()
        vectors = to_matrix(entries["vector"], quantizer.dimensions)
        bits = Ragged.of_bytes(entries["bits"].combine_chunks()).values.reshape(
            len(ids), -1
        )
        codes = BinaryCodes(
            bits, entries["radius"].to_numpy(), entries["alignment"].to_numpy()
        )
        for query_id, query, search_radius in zip(
            queries["query_id"].to_numpy(),
            to_matrix(queries["vector"], quantizer.dimensions),
            queries["reach"].to_numpy(),
        ):
            squared_distances, error = quantizer.estimate(query, cell, codes)
            lower_bounds = np.sqrt(
                np.maximum(squared_distances - confidence * error, 0)
            )
            candidates = np.flatnonzero(
                (lower_bounds <= search_radius) & (ids != query_id)
            )
            nearest, scores = _rerank(vectors, ids, query, candidates, lower_bounds, k)
            in_range = scores <= search_radius
            results.append(
                (
                    np.full(in_range.sum(), query_id),
                    ids[nearest[in_range]],
                    scores[in_range],
                )
            )
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results))))
    )


def _rerank(
    vectors: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and exact distances of the ``k`` nearest ``candidates``.

    Rows are scored in order of lower bound, until all remaining bounds exceed the k-th distance.
    """
    pending = candidates[lower_bounds[candidates].argsort()]
    nearest = pending[:0]
    scores = np.zeros(0)
    batch_size = 4 * k
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        nearest = np.append(nearest, batch)
        scores = np.append(
            scores, np.sqrt(np.square(vectors[batch] - query).sum(axis=1))
        )
        top_k = np.lexsort((ids[nearest], scores))[:k]
        nearest, scores = nearest[top_k], scores[top_k]
        pending = pending[lower_bounds[pending] <= scores[-1]]
    return nearest, scores

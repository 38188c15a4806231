"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned by id into shards of bounded size, so large sets of identical vectors do not cause skew.
Each shard has its own substring tables. Every query block is joined to every shard, where all codes within a Hamming
radius are retrieved and reranked using the original vectors. Only each shard's top-k results are shuffled.

Vectors are excluded if they are null, all zero, contain a null or non-finite component, have a null id or do not match
the index's dimensions. Rows are deduplicated by id deterministically. Ties are broken by the smaller id. Columns other
than ``vec_id`` and ``embedding`` are ignored. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missionlake.llm import arrays
from missionlake.llm.binary_codes import MultiIndex, Quantizer, hamming_distance
from missionlake.llm.tasks import Columns, bounded_sample, map_groups, map_partitions
from missionlake.runtime.scratch import materialize_with_count, materialized

# Target number of vector components per shard or query block, e.g. 16,384 vectors of 64 dimensions.
COMPONENTS_PER_BLOCK = 1 << 20

_CALIBRATION_QUERIES = 200
_BLOCK_SCHEMA = "block bigint, ids binary, vectors binary, codes binary"
_SHARD_SCHEMA = f"{_BLOCK_SCHEMA}, rows binary, offsets binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"


@dataclass(frozen=True)
class VectorIndex:
    """A DataFrame with one row per shard, plus the quantizer and parameters needed to search it."""

    shards: DataFrame
    shard_count: int
    quantizer: Quantizer
    substring_bits: int
    radius: int


def build_index(
    embeddings: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    bits: int = 128,
    substring_bits: int = 8,
    sample_size: int = 10_000,
) -> VectorIndex:
    """Build an index over all valid rows, fitting the quantizer on at most ``sample_size`` of them.

    The Hamming radius is calibrated by running up to 200 sampled rows as brute-force queries against all rows, then
    choosing the smallest radius that covers ``target_recall`` of their ``k`` true neighbours. Close neighbours yield a
    small radius, in which case 16-bit substrings require less probing than 8-bit ones.
    """
    if bits < 64 or bits % 64 or substring_bits not in (8, 16):
        raise ValueError("Codes have a multiple of 64 bits, and substrings 8 or 16.")
    length_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = _filter_valid_embeddings(embeddings, dimensions)
    sample = materialized(bounded_sample(vectors, count, sample_size, "vec_id"))
    sample_matrix = (
        _to_scaled_matrix(sample.toArrow(), dimensions) if count else np.ones((1, 1))
    )
    quantizer = Quantizer.fit(np.unique(_l2_normalize(sample_matrix), axis=0), bits)
    shards, shard_count = _pack_blocks(vectors, count, quantizer, substring_bits)
    index = VectorIndex(
        materialized(shards), shard_count, quantizer, substring_bits, radius=bits
    )
    calibration_queries = bounded_sample(sample, count, _CALIBRATION_QUERIES, "vec_id")
    distances = (
        _search_top_k(index, calibration_queries, _CALIBRATION_QUERIES, k, None)
        .toArrow()["hamming"]
        .to_pylist()
    )
    return replace(
        index,
        radius=int(np.quantile(distances or [bits], target_recall, method="higher")),
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` and ``hamming``. A query never matches
    the row with its own id. Queries with fewer than ``k`` results are retried with an increasing radius until they
    have ``k`` results or all rows have been searched.
    """
    queries, count = materialize_with_count(
        _filter_valid_embeddings(queries, len(index.quantizer.mean))
    )
    radius = index.radius
    radius_step = index.quantizer.bits // 16
    results = None
    while True:
        neighbours = materialized(_search_top_k(index, queries, count, k, radius))
        if radius < index.quantizer.bits:
            completed_ids = neighbours.filter(F.col("rank") == k).select(
                F.col("query_id").alias("vec_id")
            )
            queries, count = materialize_with_count(
                queries.join(completed_ids, "vec_id", "left_anti")
            )
        should_retry = count and radius < index.quantizer.bits
        if should_retry:
            neighbours = neighbours.join(
                queries.select(F.col("vec_id").alias("query_id")),
                "query_id",
                "left_anti",
            )
        results = neighbours if results is None else results.unionByName(neighbours)
        if not should_retry:
            return results
        radius = radius + radius_step
        radius_step = radius_step * 4


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by brute force, with the same schema as ``search``."""
    return _search_top_k(
        index,
        *materialize_with_count(
            _filter_valid_embeddings(queries, len(index.quantizer.mean))
        ),
        k,
        None,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    valid_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        is_valid
    )
    return (
        valid_df
        if dimensions is None
        else valid_df.filter(F.size("embedding") == dimensions)
    )


def _pack_blocks(
    vectors: DataFrame, count: int, quantizer: Quantizer, substring_bits: int | None
) -> tuple[DataFrame, int]:
    """Return one packed row per block and the block count. Include substring tables if ``substring_bits`` is set."""
    dimensions = len(quantizer.mean)

    def pack_block(group: pa.Table) -> Columns:
        group = group.sort_by([("vec_id", "ascending"), ("content", "ascending")])
        group = group.take(arrays.run_offsets(group["vec_id"].to_numpy())[:-1])
        ids = group["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(group, dimensions)
        packed = {
            "ids": ids,
            "vectors": _downcast_if_lossless(matrix),
            "codes": quantizer.codes(_l2_normalize(matrix)),
        }
        if substring_bits:
            tables = MultiIndex.build(packed["codes"], substring_bits)
            packed |= {"rows": tables.rows, "offsets": tables.offsets}
        return {
            "block": group["block"][:1].to_pylist(),
            **{name: [values.tobytes()] for name, values in packed.items()},
        }

    block_count = count * dimensions // COMPONENTS_PER_BLOCK + 1
    bucketed = vectors.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {block_count}) AS block",
        "xxhash64(embedding) AS content",
    )
    # Packed rows are large, so repartition to keep only a few per task and file.
    return (
        map_groups(
            bucketed.repartition(block_count, "block"),
            "block",
            pack_block,
            _SHARD_SCHEMA if substring_bits else _BLOCK_SCHEMA,
        ),
        block_count,
    )


def _search_top_k(
    index: VectorIndex, queries: DataFrame, count: int, k: int, radius: int | None
) -> DataFrame:
    """Return each query's top ``k`` neighbours within ``radius``, or across all rows if ``radius`` is None."""
    blocks, block_count = _pack_blocks(queries, count, index.quantizer, None)
    replicated_queries = blocks.selectExpr(
        "block",
        "struct(ids, vectors, codes) AS queries",
        f"explode(sequence(0L, {index.shard_count - 1}L)) AS shard",
    )
    replicated_shards = index.shards.withColumnRenamed("block", "shard").selectExpr(
        "*", f"explode(sequence(0L, {block_count - 1}L)) AS block"
    )
    dimensions = len(index.quantizer.mean)
    search_shard = partial(
        _search_shard,
        k=k,
        radius=radius,
        dimensions=dimensions,
        substring_bits=index.substring_bits,
    )
    candidates = map_partitions(
        replicated_shards.join(replicated_queries, ["shard", "block"]),
        lambda batches: (
            search_shard(batch.slice(i, 1).to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        ),
        _RESULT_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    ).filter(F.col("rank") <= k)


def _search_shard(
    shard: dict, k: int, radius: int | None, dimensions: int, substring_bits: int
) -> Columns:
    """Return the top ``k`` neighbours in one shard for each query in one block."""
    ids, vectors, norms, codes = _unpack_block(shard, dimensions)
    queries = _unpack_block(shard["queries"], dimensions)
    if radius is None:
        candidates = repeat(np.arange(len(ids)))
    else:
        tables = (np.frombuffer(shard[name], np.int32) for name in ("rows", "offsets"))
        candidates = MultiIndex(codes, *tables, substring_bits).within(
            queries[-1], radius
        )
    results = []
    for query_id, vector, norm, code, rows in zip(*queries, candidates, strict=False):
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), vector) / (
            norms[rows] * norm
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                scores[top_k],
                hamming_distance(codes[rows[top_k]], code),
            )
        )
    columns = map(np.concatenate, zip(*results, strict=True))
    return dict(zip(("query_id", "vec_id", "score", "hamming"), columns, strict=True))


def _unpack_block(block: dict, dimensions: int) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(block["ids"], np.int64)
    itemsize = len(block["vectors"]) // (len(ids) * dimensions)
    vectors = (
        np.frombuffer(block["vectors"], f"f{itemsize}")
        .astype(np.float64, copy=False)
        .reshape(len(ids), -1)
    )
    return (
        ids,
        vectors,
        np.linalg.norm(vectors, axis=1),
        np.frombuffer(block["codes"], np.uint64).reshape(len(ids), -1),
    )


def _to_scaled_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps squared values within floating-point range.
    """
    matrix = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast the matrix to float32 if no precision is lost."""
    matrix_f32 = matrix.astype(np.float32)
    return matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

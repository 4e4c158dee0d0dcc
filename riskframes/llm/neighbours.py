"""Approximate nearest neighbour search by inner product, using a sharded Vamana graph index.

Vectors are hash-partitioned into shards by row, so dense clusters do not cause skew. Each shard has
its own graph. Each query block searches every shard, and the results are merged into a global top k.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    try_divide,
    xxhash64,
)

from riskframes.llm import vamana
from riskframes.llm.arrays import lengths_to_offsets, concat_ranges
from riskframes.llm.frames import stage
from riskframes.operators.joins import lookup_join
from riskframes.operators.rows import get_top_n_per_key, repartition_for_parallelism

_INDEX_SCHEMA = "dimension int, shards long, shard long, node int, vec_ids array<long>, embedding array<double>, edges array<int>"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEY = ["dimension", "shard", "block"]


def build_index(
    vectors: DataFrame,
    rows_per_shard: int = 16_384,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index over (`vec_id`, `embedding`) rows. It has one row per graph node and can be persisted.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite value, are
    dropped. Identical vectors in a shard share a node, and duplicate rows count once. Vectors of different
    dimensions are indexed separately. Other columns are ignored, and empty input gives an empty index.
    """
    sharded = _assign_partitions(
        _filter_valid_vectors(vectors), rows_per_shard, "shard"
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return _index_shard(shard, degree, beam, alpha)

    return stage(
        repartition_for_parallelism(sharded, "dimension", "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard_index, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return the approximate top `k` for each query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id`, `score`.

    Scores are computed in double precision from the original vectors, and ties go to the smaller id. A
    query never matches its own id or vectors of another dimension; invalid queries return no rows. If an
    id has several vectors, its highest score is used. A wider `beam` improves recall but is slower.
    """
    return _search_tiles(
        index,
        queries,
        k,
        queries_per_block,
        partial(_make_graph_searcher, beam=max(beam, k + 1)),
    )


def exact_search(
    index: DataFrame, queries: DataFrame, k: int = 20, queries_per_block: int = 8_192
) -> DataFrame:
    """Return the exact top `k` by brute force over every shard, with the same schema and rules as `search`."""
    return _search_tiles(
        index, queries, k, queries_per_block, partial(_make_brute_force_searcher, k=k)
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector. Null elements count as infinity, and NaN sorts above it."""
    magnitudes = transform(
        "embedding",
        lambda value: coalesce(F.abs(value.cast("double")), lit(float("inf"))),
    )
    max_magnitude = array_max(magnitudes)
    vec_id = col("vec_id").cast("long")
    valid = vectors.filter(
        vec_id.isNotNull() & (max_magnitude > 0) & (max_magnitude < float("inf"))
    )
    return valid.select(
        vec_id.alias("vec_id"), "embedding", size("embedding").alias("dimension")
    )


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, partition_col: str
) -> DataFrame:
    """Deduplicate rows, then add the partition count for each dimension and each row's hash partition."""
    partition_counts = stage(
        vectors.groupBy("dimension").agg(
            ceil(count("*") / rows_per_partition).alias(f"{partition_col}s")
        )
    )
    return lookup_join(vectors.distinct(), partition_counts, "dimension").withColumn(
        partition_col, pmod(xxhash64("vec_id", "embedding"), col(f"{partition_col}s"))
    )


def _search_tiles(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int,
    make_searcher: Callable,
) -> DataFrame:
    blocks = stage(
        _assign_partitions(_filter_valid_vectors(queries), block_size, "block")
    )

    def replicate(df: DataFrame, other_df: DataFrame, partition_col: str) -> DataFrame:
        with_counts = lookup_join(
            df,
            other_df.select("dimension", f"{partition_col}s").distinct(),
            "dimension",
        )
        replicated = with_counts.withColumn(
            partition_col, explode(sequence(lit(0), col(f"{partition_col}s") - 1))
        )
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        return repartition_for_parallelism(
            replicated.toDF(*replicated.columns), *_TILE_KEY
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, make_searcher)

    tiles = (
        replicate(index, blocks, "block")
        .groupBy(*_TILE_KEY)
        .cogroup(replicate(blocks, index, "shard").groupBy(*_TILE_KEY))
    )
    matches = (
        tiles.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    order_by = [desc("score"), "vec_id"]
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(*order_by))
        .alias("rank")
    )
    return get_top_n_per_key(matches, ["query_id"], order_by, k).select(
        "query_id", rank, "vec_id", "score"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _index_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    vectors, inverse = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors, nodes, ids = (
        vectors[permutation],
        np.argsort(permutation)[inverse.ravel()],
        shard["vec_id"].to_numpy(),
    )
    columns = {
        "node": np.arange(len(vectors), dtype=np.int32),
        "vec_ids": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(nodes)), ids[np.lexsort((ids, nodes))]
        ),
        "embedding": _to_list_array(vectors),
        "edges": _to_list_array(
            vamana.build_graph(vamana.project_to_sphere(vectors), degree, beam, alpha)
        ),
    }
    return pa.table(
        {name: shard[name][: len(vectors)] for name in ("dimension", "shards", "shard")}
        | columns
    )


def _make_graph_searcher(shard: pa.Table, vectors: np.ndarray, beam: int) -> Callable:
    points = vamana.scale_to_float32(vectors)
    edges = shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)

    def find_candidates(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = vamana.beam_search(
            points, edges, vamana.scale_to_float32(queries, axis=1), beam
        )
        return np.nonzero(nodes >= 0)[0], nodes[nodes >= 0]

    return find_candidates


def _make_brute_force_searcher(
    shard: pa.Table, vectors: np.ndarray, k: int
) -> Callable:
    ids = shard["vec_ids"].combine_chunks().flatten()
    n_candidates = min(2 * k + 1 + len(ids) - len(ids.unique()), len(vectors))

    def find_candidates(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = queries @ vectors.T
        return np.nonzero(scores >= np.sort(scores, axis=1)[:, -n_candidates, None])

    return find_candidates


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, make_searcher: Callable
) -> pa.Table:
    # Partition counts are computed before deduplication, so a shard or block may be empty.
    if not len(shard) or not len(block):
        return pa.table({})
    shard = shard.sort_by("node")
    vectors = _to_embedding_matrix(shard)
    queries = _to_embedding_matrix(block)
    query_ids = block["vec_id"].to_numpy()
    ids_by_node = shard["vec_ids"].combine_chunks()
    ids = ids_by_node.flatten().to_numpy()
    counts = ids_by_node.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    counts = np.minimum(counts, k + 1)
    find_candidates = make_searcher(shard, vectors)
    results = []
    for batch_start in range(0, len(block), vamana.POINTS_PER_BATCH):
        query_idx, nodes = find_candidates(
            queries[batch_start : batch_start + vamana.POINTS_PER_BATCH]
        )
        scores = np.repeat(
            np.cumsum(queries[batch_start + query_idx] * vectors[nodes], axis=1)[:, -1],
            counts[nodes],
        )
        query_idx = np.repeat(batch_start + query_idx, counts[nodes])
        vec_ids = ids[concat_ranges(offsets[nodes], counts[nodes])]
        order = np.lexsort((-scores, vec_ids, query_idx))
        is_best_for_id = (np.diff(query_idx[order], prepend=-1) != 0) | (
            np.diff(vec_ids[order], prepend=0) != 0
        )
        order = order[is_best_for_id & (vec_ids[order] != query_ids[query_idx[order]])]
        order = order[np.lexsort((-scores[order], query_idx[order]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "vec_id": vec_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)

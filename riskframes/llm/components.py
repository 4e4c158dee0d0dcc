"""Distributed connected components and similarity graph construction."""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframes.llm.arrays import iter_sorted_groups
from riskframes.llm.frames import stage, uniform
from riskframes.operators.joins import lookup_join
from riskframes.operators.rows import repartition_for_parallelism

EDGES_PER_TASK = 1_000_000

# Two hub members, plus about this fraction of a block, are replicated to all blocks of a group to connect them.
_SHARED_FRACTION = 1 / 16
_MIN_MEMBERS_PER_BLOCK = 4
_EDGE_SCHEMA = "id long, other long"

SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
SimilarityPredicateFactory = Callable[[pa.RecordBatch], SimilarityPredicate]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in an edge list (`id`, `other`) with `component`, the smallest reachable id.

    The smallest node of each component has no row in the output.

    Each task contracts its edges into stars centred on their smallest nodes. The stars are then
    repartitioned across as many tasks as the edge count requires, by leaf rather than by centre to
    avoid skew from large components. This repeats until every node is either a centre or a leaf of
    exactly one star.
    """
    stars = stage(edges.select("id", "other"))
    partition_id = pmod(
        xxhash64("id"), lit(max(1, ceil(stars.count() / links_per_task)))
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _contract_edges(batches, links_per_task)

    while True:
        stars = stage(
            stars.withColumn("part", partition_id)
            .groupBy("part")
            .applyInArrow(contract_partition, _EDGE_SCHEMA)
        )
        endpoints = stars.select(explode(array("id", "other")).alias("node"), "other")
        conflicts = stage(
            endpoints.groupBy("node")
            .agg(F.min("other").alias("lower"), count("*").alias("links"))
            .filter((col("lower") < col("node")) & (col("links") > 1))
        )
        if conflicts.isEmpty():
            return stars.withColumnRenamed("other", "component")
        stars = stars.join(conflicts, col("other") == col("node"), "left")
        stars = stars.select("id", coalesce("lower", "other").alias("other"))


def build_similarity_edges(
    members: DataFrame,
    items: DataFrame,
    comparer: SimilarityPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Build edges (`id`, `other`) that connect all similar pairs within a group, without enumerating every pair.

    `members` has `group`, `id` and `weight`; `items` has `id` and the columns `comparer` reads. Given a
    batch of items, `comparer` returns a predicate that tests which candidates are similar to a given item.

    Each group is split into blocks of about `block_weight`, which are processed independently. If a split
    group ends up as one component, as any cluster of near duplicates does, no more comparisons are needed.
    Otherwise, each block of members outside the largest component is compared with every other block.
    """
    members = members.withColumn(
        "weight", least("weight", lit(ceil(block_weight / _MIN_MEMBERS_PER_BLOCK)))
    )
    hubs = array(F.min("id"), min_by("id", xxhash64("id", "group"))).alias("hubs")
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"), hubs
    )
    large_groups = stage(group_sizes.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    is_replicated = array_contains("hubs", col("id")) | (
        uniform("id", "group") * num_blocks < _SHARED_FRACTION
    )
    block_ids = when(is_replicated, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    assignments = members.join(large_groups, "group", "left").select(
        "group", "id", explode(block_ids).alias("tile")
    )
    labels = connected_components(
        _build_tile_edges(
            assignments.withColumn("component", col("id")), items, comparer
        )
    )
    edges = labels.withColumnRenamed("component", "other")
    if large_groups.isEmpty():
        return edges

    labelled = members.join(large_groups, "group", "left_semi").join(
        labels, "id", "left"
    )
    tiles = _assign_cross_component_tiles(
        stage(labelled.withColumn("component", coalesce("component", "id"))),
        block_weight,
    )
    return edges.union(_build_tile_edges(tiles, items, comparer))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("group", "id"), num_blocks)


def _assign_cross_component_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles (block pairs), skipping pairs entirely within the group's largest component."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
        F.ceil(F.max("weight") / block_weight).alias("settled_blocks"),
    )
    minor_blocks = col("stray_blocks")
    main_blocks = col("settled_blocks")
    block = col("block")
    is_minor = col("component") != col("largest")
    return (
        lookup_join(members, block_counts.filter(minor_blocks > 0), "group")
        .withColumn(
            "block",
            when(is_minor, _assign_block(minor_blocks)).otherwise(
                minor_blocks + _assign_block(main_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), minor_blocks + when(is_minor, main_blocks).otherwise(0) - 1
                )
            ),
        )
        .withColumn("tile", array(least(block, "partner"), greatest(block, "partner")))
    )


def _build_tile_edges(
    assignments: DataFrame, items: DataFrame, comparer: SimilarityPredicateFactory
) -> DataFrame:
    tiles = assignments.select(
        xxhash64("group", "tile").alias("tile"), "id", "component"
    ).join(items, "id")
    return (
        repartition_for_parallelism(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_generate_edge_batches, comparer=comparer), _EDGE_SCHEMA)
    )


def _generate_edge_batches(
    batches: Iterator, comparer: SimilarityPredicateFactory
) -> Iterator[pa.RecordBatch]:
    edges = []
    for tile in iter_sorted_groups(batches, "tile"):
        edges.extend(_iter_spanning_edges(tile["component"].to_numpy(), comparer(tile)))
        if len(edges) >= 10_000:
            yield _edges_to_batch(np.array(edges))
            edges = []
    yield _edges_to_batch(np.array(edges, np.int64).reshape(-1, 2))


def _iter_spanning_edges(
    labels: np.ndarray, is_similar: SimilarityPredicate
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting similar members. Already connected members are never compared."""
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        frontier = unvisited[labels[unvisited] == root].tolist()
        unvisited = unvisited[labels[unvisited] != root]
        while frontier and len(unvisited):
            matched_labels = labels[unvisited[is_similar(frontier.pop(), unvisited)]]
            if len(matched_labels):
                reached = np.isin(labels[unvisited], matched_labels)
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
                yield from ((label, root) for label in set(matched_labels))


def _contract_edges(batches: Iterator, links_per_task: int) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.column_stack(
                [batch[col_name].to_numpy() for col_name in ("id", "other")]
            )
        )
        if sum(map(len, buffer)) >= 2 * links_per_task:
            yield _edges_to_batch(_build_star_edges(np.concatenate(buffer)))
            buffer = []
    if buffer:
        yield _edges_to_batch(_build_star_edges(np.concatenate(buffer)))


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component of `edges`."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return np.column_stack((nodes, nodes[parents]))[nodes != nodes[parents]]


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": edges[:, 0], "other": edges[:, 1]})

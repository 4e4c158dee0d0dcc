"""Batched construction and search of a single shard's Vamana graph (Subramanya et al., "DiskANN").

Search maximises the inner product. The graph is built on unit vectors, for which `1 - inner product`
is half the squared distance. Row `i` of `edges` is the adjacency list of node `i`, padded with
self-loops.
"""

import numpy as np

POINTS_PER_BATCH = 256

_ENTRY_NODES, _EXPANDED_AT_ONCE = 64, 4
# Beam entries are packed sort keys. From high bits to low: negated inner product, node ID, 1-bit expanded flag.
_EMPTY_KEY = np.iinfo(np.int64).max


def project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Project vectors stereographically onto the unit sphere, mapping those of median norm to the equator.

    Vectors whose inner product with a query exceeds a threshold then form a spherical cap. Following edges
    between nearby points therefore leads towards larger inner products, however much the norms vary.
    """
    vectors = vectors / np.abs(vectors).max()
    sq_norms = np.square(vectors).sum(axis=1, keepdims=True)
    median_sq = np.median(sq_norms) or 1.0
    return (
        np.hstack((2 * np.sqrt(median_sq) * vectors, sq_norms - median_sq))
        / (sq_norms + median_sq)
    ).astype(np.float32)


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling, globally or along an axis, so that float32 inner products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by inserting points in growing batches: search, prune, then add reverse edges.

    Points must be in random order. The last edge column forms a ring to keep every node reachable.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    edges = np.repeat(nodes[:, None], 2 * degree, axis=1)
    num_inserted = 1
    while num_inserted < len(points):
        batch = nodes[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, POINTS_PER_BATCH)
        ]
        _, visited = _greedy_search(points[:num_inserted], edges, points[batch], beam)
        edges[batch, :degree] = robust_prune(
            points, batch, _decode_node_ids(visited, batch[:, None]), degree, alpha
        )
        _add_reverse_edges(points, edges, batch, degree, alpha)
        num_inserted += len(batch)
    for batch in _split_into_batches(np.flatnonzero(edges[:, degree] != nodes)):
        edges[batch, :degree] = robust_prune(points, batch, edges[batch], degree, alpha)
    return np.column_stack((edges[:, :degree], np.roll(nodes, -1)))


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the `beam` approximate nearest neighbours of each query, nearest first, padded with -1."""
    return _decode_node_ids(_greedy_search(points, edges, queries, beam)[0], -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates closer to a selected neighbour than to it.

    Remaining slots go to candidates whose squared distance to every selected neighbour exceeds 1 / `alpha` of
    their squared distance to the node, then to the nearest of the rest. Without this backfill, a point would
    occlude all edges between its near-duplicates.
    """
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    node_dist = np.where(
        candidates == nodes[:, None],
        np.inf,
        1 - _inner_products(vectors, points[nodes]),
    )
    products = vectors @ vectors.transpose(0, 2, 1).copy()
    selected_dist = np.full(node_dist.shape, np.inf, np.float32)
    selected = np.empty((len(nodes), degree), np.int32)
    for slot in range(degree):
        costs = np.where(
            selected_dist > node_dist,
            node_dist,
            np.where(alpha * selected_dist > node_dist, node_dist + 2, node_dist + 4),
        )
        best = costs.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(costs[rows, best]), candidates[rows, best], nodes
        )
        selected_dist = np.minimum(selected_dist, 1 - products[rows, best])
        node_dist[candidates == selected[:, slot, None]] = np.inf
    return selected


def _greedy_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search greedily from the entry nodes and return the sort keys of the final beams and of all expanded nodes."""
    entry_nodes = np.arange(min(_ENTRY_NODES, len(points)))
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, entry_nodes] = True
    beams = np.full((len(queries), beam), _EMPTY_KEY)
    visited = []
    candidates = [_encode_sort_keys(queries @ points[entry_nodes].T, entry_nodes)]
    while len(rows):
        merged = np.sort(np.hstack((beams[rows], *candidates)), axis=1)[:, :beam]
        positions = np.argsort((merged & 1).astype(bool), axis=1, kind="stable")[
            :, :_EXPANDED_AT_ONCE
        ]
        frontier = np.take_along_axis(merged, positions, axis=1)
        np.put_along_axis(merged, positions, frontier | 1, axis=1)
        beams[rows] = merged
        frontier[frontier & 1 == 1] = _EMPTY_KEY
        rows = rows[frontier[:, 0] != _EMPTY_KEY]
        frontier = frontier[frontier[:, 0] != _EMPTY_KEY]
        visited.append(np.full((len(queries), frontier.shape[1]), _EMPTY_KEY))
        visited[-1][rows] = frontier
        candidates = []
        for expanded in _decode_node_ids(
            frontier, _decode_node_ids(frontier[:, :1], 0)
        ).T:
            neighbours = edges[expanded]
            flat_indices = rows[:, None] * len(points) + neighbours
            keys = _encode_sort_keys(
                _inner_products(points.take(neighbours, axis=0), queries[rows]),
                neighbours,
            )
            candidates.append(np.where(seen.take(flat_indices), _EMPTY_KEY, keys))
            seen.put(flat_indices, True)
    visited = np.sort(np.hstack(visited), axis=1)
    return beams, visited[:, : (visited != _EMPTY_KEY).sum(axis=1).max()]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, degree: int, alpha: float
) -> None:
    """Add reverse edges to newly inserted nodes from their neighbours, pruning adjacency lists that overflow."""
    sources = np.repeat(batch, degree)
    targets = edges[batch, :degree].ravel()
    order = np.flatnonzero(sources != targets)[
        np.argsort(targets[sources != targets], kind="stable")
    ]
    affected, starts, rows, counts = np.unique(
        targets[order], return_index=True, return_inverse=True, return_counts=True
    )
    out_degrees = (edges[affected] != affected[:, None]).sum(axis=1)
    capacity = edges.shape[1]
    adjacency = np.hstack(
        (edges[affected], np.repeat(affected[:, None], counts.max(initial=0), axis=1))
    )
    adjacency[rows, out_degrees[rows] + np.arange(len(order)) - starts[rows]] = sources[
        order
    ]
    for overflow_rows in _split_into_batches(
        np.flatnonzero(out_degrees + counts > capacity)
    ):
        adjacency[overflow_rows, :degree] = robust_prune(
            points, affected[overflow_rows], adjacency[overflow_rows], degree, alpha
        )
        adjacency[overflow_rows, degree:] = affected[overflow_rows, None]
    edges[affected] = adjacency[:, :capacity]


def _split_into_batches(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[start : start + POINTS_PER_BATCH]
        for start in range(0, len(nodes), POINTS_PER_BATCH)
    ]


def _inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors @ queries[:, :, None])[:, :, 0]


def _encode_sort_keys(products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-products).view(np.int32)
    return (bits ^ bits >> 31 & 0x7FFFFFFF).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
    return np.where(keys == _EMPTY_KEY, fill_value, (keys & 0xFFFFFFFF) >> 1)

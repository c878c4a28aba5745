"""A proximity graph with robust pruning, built over the vectors of one shard.

Uses the Vamana algorithm (Subramanya et al., "DiskANN", 2019), inserting nodes in batches so that
search and pruning can be vectorized with NumPy. Edges are chosen by Euclidean distance after
inverting the vectors in the unit sphere. This moves high-norm vectors, which dominate inner product
search, to the centre of the graph (Zhou et al., "Möbius Transformation for Fast Inner Product
Search on Graph", 2019), and has no effect when all vectors have the same norm.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flatlake.llm.arrays import concat_ranges, runs

SEARCH_BATCH_SIZE = 256

_NODE_MASK = 2**31 - 1
_MIN_NORM = 1e-12


@dataclass(frozen=True)
class GraphSettings:
    """Each node gets up to ``degree`` edges from a search of width ``beam``. An edge is pruned if a
    selected neighbour is ``relaxation`` times closer to its target (alpha in Vamana).
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2


class Graph(NamedTuple):
    edges: np.ndarray  # One adjacency row per node, padded with self-loops
    entries: np.ndarray  # Entry points from which every node is reachable


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale by the maximum absolute value so that products cannot overflow, and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    directions = scale_vectors(vectors, axis=1)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    norms = np.linalg.norm(scale_vectors(vectors), axis=1, keepdims=True)
    return directions / np.maximum(norms, _MIN_NORM)


def _encode_beam_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack score, node id and a low 'expanded' bit into integers that sort by descending score."""
    bits = (-scores).view(np.int32).astype(np.int64)
    return (bits ^ (bits >> 31 & _NODE_MASK)) << 32 | nodes << 1


def beam_search(
    graph: Graph,
    points: np.ndarray,
    bias: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the top nodes found for each query, by descending ``point . query + bias``.

    Each beam holds ``beam_width`` nodes, capped at the number of entry points. The search expands
    the best unexpanded node until every node in the beam has been expanded.
    """
    entries = graph.entries
    beams = np.sort(
        _encode_beam_keys(queries @ points[entries].T + bias[entries], entries)
    )[:, :beam_width]
    is_visited = np.zeros((len(queries), len(points)), bool)
    is_visited[:, entries] = True
    active = np.arange(len(queries))
    while len(active):
        beam = beams[active]
        best = np.arange(len(active)), np.argmin(beam & 1, axis=1)
        beam[best] |= 1
        nodes = graph.edges[beam[best] >> 1 & _NODE_MASK]
        scores = (points.take(nodes, axis=0) @ queries[active, :, None])[..., 0] + bias[
            nodes
        ]
        scores[is_visited[active[:, None], nodes]] = -np.inf
        is_visited[active[:, None], nodes] = True
        beam = np.sort(np.hstack([beam, _encode_beam_keys(scores, nodes)]))[
            :, : beams.shape[1]
        ]
        beams[active] = beam
        active = active[~(beam & 1).all(axis=1)]
    return beams >> 1 & _NODE_MASK


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select directionally diverse edges for each of ``nodes`` from its row of ``candidates``.

    Repeatedly selects the nearest candidate and skips those it occludes. The strict pruning rule
    takes priority, so that the long-range edges it retains are not displaced by the short-range
    edges that the relaxed rule allows.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    sq_dists = np.einsum("ncd,ncd->nc", deltas, deltas)
    pairwise_sq_dists = (
        sq_dists[:, :, None] + sq_dists[:, None, :] - 2 * deltas @ deltas.swapaxes(1, 2)
    )
    is_used = candidates == nodes[:, None]
    sq_dists_to_selected = np.full(sq_dists.shape, np.inf, np.float32)
    edges = np.repeat(nodes[:, None], settings.degree, axis=1)
    for slot in range(settings.degree):
        is_eligible = ~is_used & (sq_dists_to_selected > sq_dists)
        is_eligible_relaxed = ~is_used & (
            settings.relaxation**2 * sq_dists_to_selected > sq_dists
        )
        is_eligible = np.where(
            is_eligible.any(axis=1, keepdims=True), is_eligible, is_eligible_relaxed
        )
        nearest = np.argmin(np.where(is_eligible, sq_dists, np.inf), axis=1)
        edges[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], nodes
        )
        is_used |= candidates == edges[:, slot, None]
        sq_dists_to_selected = np.minimum(
            sq_dists_to_selected, pairwise_sq_dists[rows, nearest]
        )
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, sources: np.ndarray, settings: GraphSettings
) -> None:
    """Re-prune the neighbours of ``sources`` in place, with reverse edges as extra candidates."""
    targets = edges[sources].T.ravel()
    order = np.argsort(targets, kind="stable")
    starts, counts = runs(targets[order])
    nodes = targets[order[starts]]
    counts = np.minimum(counts, settings.degree)
    reverse_edges = np.repeat(nodes[:, None], counts.max(), axis=1)
    is_filled = np.arange(counts.max()) < counts[:, None]
    reverse_edges[is_filled] = np.tile(sources, settings.degree)[
        order[concat_ranges(starts, counts)]
    ]
    count_order = np.argsort(counts, kind="stable")
    for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
        batch = count_order[start : start + SEARCH_BATCH_SIZE]
        candidates = np.hstack(
            [edges[nodes[batch]], reverse_edges[batch, : counts[batch].max()]]
        )
        edges[nodes[batch]] = robust_prune(points, nodes[batch], candidates, settings)


def _extend_entry_points(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    is_visited = np.zeros(len(edges), bool)
    frontier = entries
    while True:
        while len(frontier):
            is_visited[frontier] = True
            neighbours = edges[frontier].ravel()
            frontier = np.unique(neighbours[~is_visited[neighbours]])
        if is_visited.all():
            return entries
        frontier = np.flatnonzero(~is_visited)[:1]
        entries = np.append(entries, frontier)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build the proximity graph over ``vectors``, which should be distinct and in random order."""
    points = _invert_vectors(vectors)
    # This bias makes maximizing the score equivalent to minimizing Euclidean distance.
    bias = -0.5 * np.einsum("nd,nd->n", points, points)
    edges = np.repeat(np.arange(len(points))[:, None], settings.degree, axis=1)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + SEARCH_BATCH_SIZE, len(points))
        )
        partial_graph = Graph(edges, np.arange(min(n_inserted, settings.beam)))
        candidates = beam_search(
            partial_graph, points, bias, points[nodes], settings.beam
        )
        # Nodes in this batch are not yet reachable in the graph, so compare them directly.
        batch_neighbours = np.argsort(
            -(points[nodes] @ points[nodes].T + bias[nodes]), axis=1
        )
        candidates = np.hstack(
            [candidates, nodes[batch_neighbours[:, : settings.degree // 4 + 1]]]
        )
        edges[nodes] = robust_prune(points, nodes, candidates, settings)
        _add_reverse_edges(points, edges, nodes, settings)
        n_inserted += len(nodes)

    # Entry points are the first nodes (a random sample of the shard) and the most central ones.
    insertion_order = np.arange(len(points))
    norm_order = np.argsort(-bias, kind="stable")
    entries = np.union1d(insertion_order[: settings.beam], norm_order[: settings.beam])
    return Graph(edges, _extend_entry_points(edges, entries))

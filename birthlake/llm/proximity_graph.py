"""Batched construction and search of a per-shard Vamana graph (Subramanya et al., 2019).

A graph is an adjacency array of out-neighbours per node, padded with the node's own id. Similarity is measured by
inner product.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ENTRY_NODES = 16
_SEARCH_BATCH_SIZE = 256

# Each beam slot packs the negated score's bits, the node id and an expanded flag into one sortable integer.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps up to `degree` edges per node, and a node may grow to 1.5 times that before it is pruned again.
    An edge is pruned if a retained neighbour is `relaxation` times closer to its target than the source node is.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def build(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build a graph from randomly ordered unit vectors, inserting them in batches that double up to a fixed size.

    Each node also has an edge to the next one, so every node stays reachable after pruning.
    """
    nodes = np.arange(len(vectors), dtype=np.int32)
    edges = np.repeat(nodes[:, None], config.degree * 3 // 2 + 1, axis=1)
    num_inserted = 1
    while num_inserted < len(nodes):
        batch = nodes[
            num_inserted : num_inserted + min(num_inserted, _SEARCH_BATCH_SIZE)
        ]
        entry_nodes = nodes[: min(num_inserted, _NUM_ENTRY_NODES)]
        _, visited = _greedy_search(
            vectors, edges, vectors[batch], entry_nodes, config.build_beam
        )
        _prune_edges(
            vectors,
            edges,
            batch,
            np.where(visited < 0, batch[:, None], visited),
            config,
        )
        _add_reverse_edges(vectors, edges, batch, config)
        num_inserted += len(batch)
    successors = np.roll(nodes, -1)[:, None]
    return np.hstack([successors, np.where(edges == successors, nodes[:, None], edges)])


def search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top `beam` nodes found for each query, or all nodes if the graph has fewer.

    The graph only captures direction, but a distant vector with a large norm can still have the highest inner
    product, so the search starts from the vectors with the largest norms.
    """
    entry_nodes = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")[
        : 2 * beam
    ]
    batches = (
        queries[start : start + _SEARCH_BATCH_SIZE]
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.vstack(
        [
            _greedy_search(vectors, edges, batch, entry_nodes, min(beam, len(vectors)))[
                0
            ]
            for batch in batches
        ]
    )


def _greedy_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search for each query, expanding the best unexpanded node until none remain.

    Returns the node ids in the final beams, and the expanded nodes padded with -1.
    """
    active = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), bool)
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    history = []
    candidates = np.broadcast_to(entry_nodes, (len(queries), len(entry_nodes)))
    while len(active):
        score_bits = (
            -(vectors.take(candidates, axis=0) @ queries[active, :, None])[..., 0]
        ).view(np.int32)
        slots = (score_bits ^ (score_bits >> 31) & 0x7FFFFFFF).astype(
            np.int64
        ) << 32 | candidates << 1
        slots[seen[active[:, None], candidates]] = _EMPTY_SLOT
        seen[active[:, None], candidates] = True
        merged = np.sort(np.hstack([beams[active], slots]), axis=1)[:, :beam_width]

        best_index = np.arange(len(active)), (merged & 1).argmin(axis=1)
        best = merged[best_index]
        merged[best_index] |= 1
        beams[active] = merged
        active = active[best & 1 == 0]
        expanded = _unpack_node_ids(best[best & 1 == 0])
        history.append(np.full(len(queries), -1, np.int32))
        history[-1][active] = expanded
        candidates = edges[expanded]
    return _unpack_node_ids(beams), np.stack(history, axis=1)


def _unpack_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1


def _prune_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    config: GraphConfig,
) -> None:
    """Set the edges of `nodes` to their nearest `candidates`, skipping any occluded by a closer retained neighbour."""
    distances = 1 - (vectors[candidates] @ vectors[nodes, :, None])[..., 0]
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    points = vectors[candidates]
    # For unit vectors, one minus the inner product is half the squared Euclidean distance.
    unoccluded = (
        config.relaxation**2 * (1 - points @ np.ascontiguousarray(points.mT))
        > distances[:, None, :]
    )

    rows = np.arange(len(nodes))
    eligible = candidates != nodes[:, None]
    edges[nodes] = nodes[:, None]
    for slot in range(config.degree):
        nearest = eligible.argmax(axis=1)
        edges[nodes, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], nodes
        )
        eligible &= unoccluded[rows, nearest]
        eligible[rows, nearest] = False


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray, config: GraphConfig
) -> None:
    """Add a reverse edge for every outgoing edge of `batch`, pruning nodes whose adjacency lists overflow."""
    rows, slots = np.nonzero(edges[batch] != batch[:, None])
    order = np.argsort(edges[batch[rows], slots], kind="stable")
    src = edges[batch[rows], slots][order]
    dst = batch[rows][order]
    while len(src):
        slots = (
            (edges[src] != src[:, None]).sum(axis=1)
            + np.arange(len(src))
            - src.searchsorted(src)
        )
        fits = slots < edges.shape[1]
        edges[src[fits], slots[fits]] = dst[fits]
        src, dst = src[~fits], dst[~fits]
        full_nodes = np.unique(src)
        for start in range(0, len(full_nodes), _SEARCH_BATCH_SIZE):
            nodes = full_nodes[start : start + _SEARCH_BATCH_SIZE]
            _prune_edges(vectors, edges, nodes, edges[nodes], config)

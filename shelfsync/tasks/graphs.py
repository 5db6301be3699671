"""Map-side connected components, which combine a task's edges before the shuffle."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

BATCHES_PER_BLOCK = 100


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each block of edges, map every node to the lowest-ranked node in its component."""
    for block in batched(batches, BATCHES_PER_BLOCK):
        edges = pa.Table.from_batches(block)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices])
        src, dst = np.split(np.argsort(rank_order)[inverse_indices], 2)
        nodes = nodes[rank_order]
        leaders = nodes[label_connected_components(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "leader": leaders})


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the lowest node in its connected component."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents

"""Connected components of a graph that fits in a single task's memory."""

import numpy as np


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the undirected edges ``(src[i], dst[i])`` and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots = np.arange(len(nodes))
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return nodes, nodes[roots]

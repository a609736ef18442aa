"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.batches import concatenate_ranges

# A node holds a fingerprint, its tree key, and an edge encoded as parent index * 65 + Hamming
# distance to the parent. Root nodes have a negative edge.
NODE_DTYPE = np.dtype([("fingerprint", "<u8"), ("tree", "<i8"), ("edge", "<i8")])

_N_DISTANCES = 65
_MAX_FRONTIER_PAIRS = 1 << 21


def build_forest(fingerprints: np.ndarray, tree_keys: np.ndarray) -> np.ndarray:
    """Build one BK-tree per distinct key, inserting level by level, and return the node array."""
    nodes = np.zeros(len(fingerprints), NODE_DTYPE)
    nodes["fingerprint"], nodes["tree"], nodes["edge"] = fingerprints, tree_keys, -1
    _, roots, inverse = np.unique(tree_keys, return_index=True, return_inverse=True)
    pending = np.arange(len(nodes))
    parents = roots[inverse]
    while (is_pending := pending != parents).any():
        pending = pending[is_pending]
        parents = parents[is_pending]
        distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
        edges, first_indices, inverse = np.unique(
            parents * _N_DISTANCES + distances, return_index=True, return_inverse=True
        )
        nodes["edge"][pending[first_indices]] = edges
        parents = pending[first_indices][inverse]
    return nodes


def search_forest(
    nodes: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for same-tree matches within ``radius``.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees whose
    edge distance is in [d - radius, d + radius], so all other subtrees are pruned.
    """
    children = np.argsort(nodes["edge"])
    edges = nodes["edge"][children]
    roots = children[edges < 0]
    roots = roots[np.argsort(nodes["tree"][roots])]
    probe_roots = roots.take(
        nodes["tree"][roots].searchsorted(probes["tree"]), mode="clip"
    )
    probes_with_tree = np.flatnonzero(nodes["tree"][probe_roots] == probes["tree"])

    batch_size = max(1, _MAX_FRONTIER_PAIRS // len(nodes))
    for start in range(0, len(probes_with_tree), batch_size):
        probe_indices = probes_with_tree[start : start + batch_size]
        node_indices = probe_roots[probe_indices]
        while len(probe_indices):
            differing_bits = (
                probes["fingerprint"][probe_indices]
                ^ nodes["fingerprint"][node_indices]
            )
            distances = np.bitwise_count(differing_bits).astype(np.int64)
            yield probe_indices[distances <= radius], node_indices[distances <= radius]
            low, high = (
                np.clip(distances + delta, 0, _N_DISTANCES)
                for delta in (-radius, radius + 1)
            )
            low, high = (
                edges.searchsorted(node_indices * _N_DISTANCES + bound)
                for bound in (low, high)
            )
            probe_indices, node_indices = (
                np.repeat(probe_indices, high - low),
                children[concatenate_ranges(low, high - low)],
            )

"""A forest of random-projection trees over unit vectors, searched with a shared priority queue.

See Dasgupta and Freund, "Random projection trees and low dimensional manifolds" (2008), and
Silpa-Anan and Hartley, "Optimised KD-trees for fast image descriptor matching" (2008).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_PROBES = 100


class _SplitNode(NamedTuple):
    normal: np.ndarray
    median: float
    below: int
    above: int


class ProjectionForest:
    """Approximate nearest-neighbour index built from random-projection trees.

    Each tree recursively splits ``points`` at the median of their projections onto the line through
    two random points. Node ids start at 0. A leaf is an array of row indices into ``points``.
    """

    def __init__(self, points: np.ndarray, trees: int, seed: int, leaf_size: int = 64):
        self._random = np.random.default_rng(seed)
        self._leaf_rows = leaf_size
        self.nodes: list[_SplitNode | np.ndarray] = []
        all_rows = np.arange(len(points), dtype=np.int32)
        self._roots = [self._grow(points, all_rows) for _ in range(trees)]

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each vector falls into in the first tree."""
        leaf_ids = np.empty(len(vectors), np.int64)
        stack = [(self._roots[0], np.arange(len(vectors)))]
        while stack:
            node_id, rows = stack.pop()
            leaf_ids[rows] = node_id
            if len(rows) and isinstance(node := self.nodes[node_id], _SplitNode):
                is_above = vectors[rows] @ node.normal > node.median
                stack += [(node.above, rows[is_above]), (node.below, rows[~is_above])]
        return leaf_ids

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        A node's cost is the sum of the squared distances from ``query`` to the hyperplanes that
        separate it from the node. All trees share one queue, so the lowest-cost node in the forest
        is always expanded next.
        """
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node_id = heapq.heappop(queue)
            while isinstance(node := self.nodes[node_id], _SplitNode):
                margin = float(node.normal.dot(query)) - node.median
                node_id, far_id = (
                    (node.above, node.below) if margin > 0 else (node.below, node.above)
                )
                heapq.heappush(queue, (cost + margin * margin, far_id))
            yield node_id

    def leaves_needed(self, points: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves a ``k``-nearest-neighbour query must visit to reach ``recall``.

        This depends on how clustered the indexed ``points`` are, so it is measured on a sample.
        """
        visit_counts = []
        for probe in self._random.permutation(len(points))[:_NUM_PROBES]:
            missing = set(np.argsort(points @ points[probe])[-k - 1 :].tolist()) - {
                probe
            }
            for num_visited, leaf_id in enumerate(self.leaves(points[probe]), 1):
                found = missing.intersection(self.nodes[leaf_id].tolist())
                visit_counts += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            len(self._roots),
            int(np.quantile(visit_counts or [0], recall, method="higher")),
        )

    def _grow(self, points: np.ndarray, rows: np.ndarray) -> int:
        node = rows
        if len(rows) > self._leaf_rows:
            a, b = points[self._random.choice(rows, 2, replace=False)]
            normal = (a - b) / (np.linalg.norm(a - b) or 1)
            projections = points[rows] @ normal
            order = np.argsort(projections)
            mid = len(rows) // 2
            median = float(projections[order[mid - 1 : mid + 1]].mean())
            children = (
                self._grow(points, rows[side]) for side in (order[:mid], order[mid:])
            )
            node = _SplitNode(normal, median, *children)
        self.nodes.append(node)
        return len(self.nodes) - 1

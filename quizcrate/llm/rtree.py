"""A bulk-loaded R-tree for batched queries over the points within a single task."""

from collections.abc import Callable, Iterator

import numpy as np

_FAN_OUT = 4

BoxTest = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class RTree:
    """A node with the bounding box of ``points[indices]``, split recursively along the axis of highest variance."""

    def __init__(self, points: np.ndarray, indices: np.ndarray, leaf_size: int) -> None:
        node_points = points[indices]
        self._points = points
        self._members = indices
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children: list[RTree] = []
        if len(indices) > leaf_size:
            sorted_indices = indices[
                np.argsort(
                    node_points[:, node_points.var(axis=0).argmax()], kind="stable"
                )
            ]
            splits = np.array_split(
                sorted_indices, min(_FAN_OUT, -(-len(indices) // leaf_size))
            )
            self._children = [RTree(points, split, leaf_size) for split in splits]

    def search(
        self, query_indices: np.ndarray, may_match: BoxTest
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each candidate leaf's point indices with the ``query_indices`` that may match them.

        ``may_match(points, low, high)`` returns a mask of the query points that could have a match in a bounding box.
        """
        query_indices = query_indices[
            may_match(self._points.take(query_indices, axis=0), self._low, self._high)
        ]
        if query_indices.size and not self._children:
            yield self._members, query_indices
        elif query_indices.size:
            for child in self._children:
                yield from child.search(query_indices, may_match)

"""An R-tree over count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented as a point holding its token count per bucket.
The sum of the element-wise minima of two points is an upper bound on the intersection size of their sets.
The upper corner of a node's bounding box gives the same bound for every set in its subtree
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_MIN_GROUPS, _MAX_GROUPS = 16, 4096


def build_count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one count vector per set of token hashes.

    Targets about two tokens per bucket for each set, because fuller buckets make the vectors hard to distinguish.
    """
    num_buckets = np.uint64(
        min(
            max(sum(map(len, token_sets)) // (2 * len(token_sets)), _MIN_GROUPS),
            _MAX_GROUPS,
        )
    )
    return np.array(
        [
            np.bincount((tokens % num_buckets).astype(np.intp), minlength=num_buckets)
            for tokens in token_sets
        ],
        np.int32,
    )


class CountTree(NamedTuple):
    """An R-tree node with its bounding box's upper corner and its range of set sizes. A leaf holds one ``point``."""

    corner: np.ndarray
    smallest: int
    largest: int
    point: int
    children: list[CountTree]

    @classmethod
    def build(cls, points: np.ndarray, point_ids: np.ndarray) -> CountTree:
        """Bulk-load the ``point_ids`` rows of ``points`` top-down, splitting on the highest-variance dimension."""
        if len(point_ids) == 1:
            size = int(points[point_ids[0]].sum())
            return cls(points[point_ids[0]], size, size, int(point_ids[0]), [])
        if len(point_ids) > _FANOUT:
            point_ids = point_ids[
                np.argsort(
                    points[point_ids, points[point_ids].var(axis=0).argmax()],
                    kind="stable",
                )
            ]
        children = [
            cls.build(points, child_ids)
            for child_ids in np.array_split(point_ids, min(_FANOUT, len(point_ids)))
        ]
        return cls(
            np.maximum.reduce([child.corner for child in children]),
            min(child.smallest for child in children),
            max(child.largest for child in children),
            min(child.point for child in children),
            children,
        )

    def search(
        self,
        query_ids: np.ndarray,
        query_points: np.ndarray,
        query_sizes: np.ndarray,
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed point's id with the higher ``query_ids`` that may meet the Jaccard ``threshold`` with it.

        ``query_points`` and ``query_sizes`` are the count vectors and set sizes of the queries.
        """
        max_overlap = np.minimum(
            np.minimum(query_points, self.corner).sum(axis=1), self.largest
        )
        union_size = query_sizes + np.maximum(max_overlap, self.smallest) - max_overlap
        is_candidate = (query_ids > self.point) & (
            threshold.denominator * max_overlap >= threshold.numerator * union_size
        )
        if not is_candidate.any():
            return
        if not self.children:
            yield self.point, query_ids[is_candidate]
            return
        candidates = (
            query_ids[is_candidate],
            query_points[is_candidate],
            query_sizes[is_candidate],
        )
        for child in self.children:
            yield from child.search(*candidates, threshold)

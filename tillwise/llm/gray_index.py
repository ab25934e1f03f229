"""Hierarchical index for Hamming distance search over 64-bit fingerprints sorted in Gray code order.

Adjacent fingerprints in Gray order share most of their leading bits. Each node of a binary tree
over the sorted fingerprints stores a mask of the bits common to all its members and the values of
those bits. A child's mask is a superset of its parent's, so the distance between two nodes never
decreases with depth. Once it exceeds the threshold, the pair of subtrees is pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Node pairs are processed depth first in batches of this size to bound memory use.
_PAIRS_PER_BATCH = 2**15


class TreeLevel(NamedTuple):
    """The nodes at one tree level, with each node's common bits and the range of cells its members cover."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> TreeLevel:
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return TreeLevel(
            mask,
            self.pattern[left] & mask,
            self.first_cell[left],
            self.last_cell[right],
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """Index of unsigned fingerprints partitioned by cell id. Only fingerprints in the same cell are compared."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.fingerprints = fingerprints[order]
        cells = cells[order]
        self.levels = [
            TreeLevel(~np.zeros_like(fingerprints), self.fingerprints, cells, cells)
        ]
        while len(self.levels[-1].mask) > 1:
            self.levels.append(self.levels[-1].parents())

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each entry of `fingerprints` with the lowest index in its connected component.

        Fingerprints are linked if their Hamming distance is at most ``max_distance``. Node pairs whose members
        are all already connected are also pruned, which avoids enumerating every pair in a near-duplicate cluster.
        """
        size = len(self.fingerprints)
        labels = np.arange(size)
        run_ids = labels.copy()
        stack = [(len(self.levels) - 1, labels[:1].copy(), labels[:1].copy())]
        while stack:
            height, left, right = stack.pop()
            mask, pattern, first_cell, last_cell = self.levels[height]
            min_distances = np.bitwise_count(
                (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
            )
            is_candidate = (min_distances <= max_distance) & (
                last_cell[left] >= first_cell[right]
            )
            nodes = np.stack([left[is_candidate], right[is_candidate]])
            first = nodes << height
            last = np.minimum((nodes + 1) << height, size) - 1
            is_connected = (run_ids[first] == run_ids[last]).all(axis=0) & (
                labels[first[0]] == labels[first[1]]
            )
            left, right = nodes[:, ~is_connected]
            if height:
                stack += self._children(height, left, right)
            elif len(left):
                labels = _union_groups(labels, left, right)
                run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        return labels

    def _children(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        left, right = (2 * left[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * right[:, None] + [0, 1, 0, 1]
        ).ravel()
        is_valid = (left <= right) & (right < len(self.levels[height - 1].mask))
        left, right = left[is_valid], right[is_valid]
        starts = range(0, len(left), _PAIRS_PER_BATCH)
        return [
            (
                height - 1,
                left[i : i + _PAIRS_PER_BATCH],
                right[i : i + _PAIRS_PER_BATCH],
            )
            for i in starts
        ]


def _union_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked groups with union-find. On input and output, each label is the lowest index in its group."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels

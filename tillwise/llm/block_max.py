"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Examples are split into blocks, and the index stores each term's maximum weight per block. These
give an upper bound on a query's similarity to any example in the block. Blocks are scored in
descending order of upper bound until none can improve on the current top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size

BLOCK_SIZE = 64

# Round similarities so that ties do not depend on floating-point summation order.
_DECIMAL_PLACES = 12


class SparseRows(NamedTuple):
    """Sparse vectors stored as flat arrays of terms and positive weights, with a term count per row."""

    terms: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        entries = concat_ranges(
            lengths_to_offsets(self.counts)[:-1][rows], self.counts[rows]
        )
        return SparseRows(self.terms[entries], self.weights[entries], self.counts[rows])


class BlockMaxIndex:
    """Inverted index keyed by term and block. Searches prune more blocks when similar examples share a block."""

    def __init__(
        self, examples: SparseRows, num_terms: int, block_size: int = BLOCK_SIZE
    ) -> None:
        self.block_size = block_size
        self.blocks = max(1, -(-len(examples.counts) // block_size))
        block_ids, offsets_in_block = np.divmod(examples.owners(), block_size)
        list_keys = examples.terms.astype(np.int64) * self.blocks + block_ids
        order = np.argsort(list_keys, kind="stable")
        self.seats = offsets_in_block[order].astype(np.int32)
        self.weights = examples.weights[order]
        # One posting list per non-empty (term, block) pair.
        self.lists, lengths = np.unique(list_keys, return_counts=True)
        self.list_offsets = lengths_to_offsets(lengths)
        self.maxima = np.maximum.reduceat(self.weights, self.list_offsets[:-1])
        self.term_offsets = np.searchsorted(
            self.lists, np.arange(num_terms + 1) * self.blocks
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top ``k`` examples for each query, highest first.

        Ties are broken by the lowest index. If fewer than ``k`` examples share a term with the query,
        the result is padded with index -1 and similarity 0.
        """
        neighbours = np.full((len(queries.counts), k), -1)
        similarities = np.zeros((len(queries.counts), k))
        nonempty = np.flatnonzero(queries.counts)
        for batch in slice_by_size(
            queries.counts[nonempty] * max(self.blocks, self.block_size)
        ):
            neighbours[nonempty[batch]], similarities[nonempty[batch]] = self._search(
                queries.take(nonempty[batch]), k
            )
        return neighbours, similarities

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        neighbours = np.full((len(bounds), k), -1)
        similarities = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for next_block in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, next_block[active]]
            kth_score = similarities[active, -1]
            wins_ties = next_block[active] * self.block_size < neighbours[active, -1]
            active = active[(bound > kth_score) | (bound == kth_score) & wins_ties]
            if not len(active):
                break
            block_ids = next_block[active]
            candidates = np.hstack(
                [
                    neighbours[active],
                    block_ids[:, None] * self.block_size + np.arange(self.block_size),
                ]
            )
            scores = np.hstack(
                [similarities[active], self._open(queries.take(active), block_ids)]
            )
            top_k = np.lexsort((candidates, -scores))[:, :k]
            neighbours[active], similarities[active] = (
                np.take_along_axis(values, top_k, 1) for values in (candidates, scores)
            )
        return neighbours, similarities

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the similarity for each query and block."""
        starts = self.term_offsets[queries.terms]
        counts = self.term_offsets[queries.terms + 1] - starts
        list_ids = concat_ranges(starts, counts)
        return _accumulate_dot_products(
            queries,
            counts,
            self.lists[list_ids] % self.blocks,
            self.maxima[list_ids],
            self.blocks,
        )

    def _open(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score each query against every example in its corresponding block."""
        list_keys = queries.terms.astype(np.int64) * self.blocks + np.repeat(
            block_ids, queries.counts
        )
        starts, ends = (
            self.list_offsets[np.searchsorted(self.lists, list_keys, side)]
            for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        return _accumulate_dot_products(
            queries,
            ends - starts,
            self.seats[postings],
            self.weights[postings],
            self.block_size,
        )


def _accumulate_dot_products(
    queries: SparseRows,
    match_counts: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Multiply each query term's weight by those of its matching index entries, and sum by query and column."""
    flat_indices = np.repeat(queries.owners() * num_columns, match_counts) + columns
    sums = np.bincount(
        flat_indices,
        np.repeat(queries.weights, match_counts) * weights,
        len(queries.counts) * num_columns,
    )
    return sums.reshape(-1, num_columns).round(_DECIMAL_PLACES)

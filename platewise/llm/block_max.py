"""Exact top-k search by dot product over sparse non-negative vectors.

The postings of each term are cut at fixed blocks of vectors, and each part knows its largest weight (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Those maxima bound the best score in
a block, so blocks are scored from the most promising down until none can reach the k-th best.
"""

from __future__ import annotations

import numpy as np

from platewise.llm.batches import concat_ranges, run_starts

# Scores that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 12
_INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """An inverted index over sparse vectors given in coordinate (COO) format as ``row, term, weight`` entries.

    Pruning is most effective when similar vectors have nearby row indices.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._block_size = block_size
        self._n_blocks = int(rows.max(initial=0)) // block_size + 1
        keys = terms[order].astype(np.int64) * self._n_blocks + self._rows // block_size
        # A part is a posting list segment: the postings of one term in one block.
        self._part_starts = run_starts(keys)
        self._part_lengths = np.diff(self._part_starts, append=len(keys))
        self._part_maxima = np.maximum.reduceat(self._weights, self._part_starts)
        part_terms, self._part_blocks = np.divmod(
            keys[self._part_starts], self._n_blocks
        )
        self._first_parts = np.searchsorted(part_terms, np.arange(n_terms + 1))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` vectors that share a term with the query.

        Results are sorted by descending score, with ties broken by ascending row index.
        """
        n_parts = self._first_parts[terms + 1] - self._first_parts[terms]
        parts = concat_ranges(self._first_parts[terms], n_parts)
        query_weights = np.repeat(weights, n_parts)
        blocks = self._part_blocks[parts]
        upper_bounds = np.bincount(
            blocks, query_weights * self._part_maxima[parts], self._n_blocks
        ).round(_DECIMALS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[batch] = True
            batch_rows, batch_scores = self._score(
                parts[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                can_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * self._block_size < rows[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | can_win_tie]
        return rows, scores

    def _score(
        self, parts: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._part_lengths[parts]
        postings = concat_ranges(self._part_starts[parts], lengths)
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        ).round(_DECIMALS)

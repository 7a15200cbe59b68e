"""Exact top-k search by dot product over a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tocsin.llm.arrays import lengths_to_offsets, expand_runs

# Each result is packed into one integer ranking key: the fixed-point score in the high bits and
# the bit-inverted row index in the low bits.
_SCORE_UNIT = 1 << 30
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
# For terms in more than this fraction of rows, a matrix product is faster than a posting list.
_COMMON_TERM_FRACTION = 1 / 16
# Number of queries per batch, which limits the size of intermediate arrays.
_BATCH_QUERIES = 256


class SparseRows(NamedTuple):
    """CSR unit vectors with positive weights; row ``i`` is ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def parts(self, batch_size: int) -> Iterator["SparseRows"]:
        """Yield consecutive batches of at most ``batch_size`` rows."""
        for start in range(0, len(self.bounds) - 1, batch_size):
            offsets = self.bounds[start : start + batch_size + 1]
            entries = slice(offsets[0], offsets[-1])
            yield SparseRows(
                offsets - offsets[0], self.terms[entries], self.weights[entries]
            )


class _Postings(NamedTuple):
    """Rows split into a dense matrix of ``common`` terms and sparse entries sorted by term."""

    common: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _Block:
    """Posting lists for a block of consecutive rows, with the maximum weight of each list."""

    def __init__(self, postings: _Postings):
        self._common, self._rows, terms, self._weights = postings
        self._common_maxima = self._common.max(axis=0)
        terms, starts = np.unique(terms, return_index=True)
        # Append a sentinel larger than any term to keep searchsorted results in bounds.
        self._terms = np.append(terms, np.iinfo(np.int32).max).astype(np.int32)
        self._bounds = np.append(starts, len(self._rows)).astype(np.int32)
        self._maxima = np.maximum.reduceat(self._weights, starts)

    def match(self, queries: _Postings) -> _Postings:
        """Keep query entries whose term is in this block, replacing terms with posting list ids."""
        list_ids = np.searchsorted(self._terms, queries.terms)
        hits = np.flatnonzero(self._terms[list_ids] == queries.terms)
        return _Postings(
            queries.common, queries.rows[hits], list_ids[hits], queries.weights[hits]
        )

    def ceilings(self, matched: _Postings) -> np.ndarray:
        """Return each query's upper bound on the score of any row in this block."""
        common, query_ids, list_ids, weights = matched
        sparse_bounds = np.bincount(
            query_ids, weights * self._maxima[list_ids], len(common)
        )
        return common @ self._common_maxima + sparse_bounds

    def scores(self, matched: _Postings, active: np.ndarray) -> np.ndarray:
        """Score all rows in this block for each active query."""
        common, *entries = matched
        active_entries = np.flatnonzero(active[matched.rows])
        query_ids, list_ids, weights = (values[active_entries] for values in entries)
        starts = self._bounds[list_ids]
        lengths = self._bounds[list_ids + 1] - starts
        postings = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
        postings += np.arange(len(postings))
        flat_indices = np.repeat(
            (np.cumsum(active) - 1)[query_ids] * len(self._common), lengths
        )
        flat_indices += self._rows.take(postings)
        products = np.repeat(weights, lengths)
        products *= self._weights.take(postings)
        scores = common[active] @ self._common.T
        np.add.at(scores.reshape(-1), flat_indices, products)
        return scores


class BlockMaxIndex:
    """An inverted index split into blocks of rows, with each term's maximum weight per block.

    The maxima give an upper bound on the score of any row in a block. A query scores the block with
    the highest bound first, then skips blocks that cannot change its top-k results. Pruning is more
    effective when the rows within a block are similar. Index size scales with the number of
    non-zero entries.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = 512):
        is_common = np.bincount(
            rows.terms, minlength=n_terms
        ) > _COMMON_TERM_FRACTION * (len(rows.bounds) - 1)
        self._n_common = np.count_nonzero(is_common)
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._blocks = [
            _Block(self._postings(batch)) for batch in rows.parts(block_rows)
        ]
        self._first_rows = np.arange(len(self._blocks)) * block_rows

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and their scores, breaking ties by lowest row index.

        Rows that share no term with a query are excluded. Results are padded with row -1, score 0.
        """
        top_k = np.zeros((len(queries.bounds) - 1, k), np.int64)
        if self._blocks and len(top_k):
            batches = map(self._postings, queries.parts(_BATCH_QUERIES))
            top_k = np.vstack([self._best(batch, k) for batch in batches])[:, ::-1]
        return (
            np.where(top_k > 0, ~top_k & _ROW_MASK, -1),
            (top_k >> _ROW_BITS) / _SCORE_UNIT,
        )

    def _postings(self, rows: SparseRows) -> _Postings:
        row_ids, _ = expand_runs(np.diff(rows.bounds))
        columns = self._columns[rows.terms]
        dense = columns >= 0
        common = np.zeros((len(rows.bounds) - 1, self._n_common))
        common[row_ids[dense], columns[dense]] = rows.weights[dense]
        sparse = np.flatnonzero(~dense)
        sparse = sparse[np.argsort(rows.terms[sparse])]
        row_ids, terms = (
            values[sparse].astype(np.int32) for values in (row_ids, rows.terms)
        )
        return _Postings(common, row_ids, terms, rows.weights[sparse])

    def _best(self, queries: _Postings, k: int) -> np.ndarray:
        """Return each query's top ``k`` ranking keys in ascending order."""
        block_matches = [(block, block.match(queries)) for block in self._blocks]
        bounds = np.column_stack(
            [block.ceilings(matched) for block, matched in block_matches]
        )
        max_keys = _ranking_keys(bounds, self._first_rows)
        best_block = bounds.argmax(axis=1)
        top_k = np.zeros((len(bounds), k), np.int64)
        for first_pass in (True, False):
            for i, (block, matched) in enumerate(block_matches):
                active = ((best_block == i) == first_pass) & (
                    max_keys[:, i] > top_k[:, 0]
                )
                if active.any():
                    scores = block.scores(matched, active)
                    keys = _ranking_keys(
                        scores, self._first_rows[i] + np.arange(scores.shape[1])
                    )
                    keys = np.partition(np.hstack([top_k[active], keys]), -k, axis=1)
                    top_k[active] = np.sort(keys[:, -k:], axis=1)
        return top_k


def _ranking_keys(scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # Clip to 1: cosine similarity never exceeds 1, but its upper bound can.
    fixed_point = np.rint(np.minimum(scores, 1) * _SCORE_UNIT).astype(np.int64)
    return np.where(fixed_point > 0, fixed_point << _ROW_BITS | (~rows & _ROW_MASK), 0)

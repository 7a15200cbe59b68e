"""Count-weighted word shingles and their exact weighted Jaccard similarity."""

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import derive_hashes, group_hashes_by_run, expand_runs
from tocsin.llm.darts import WeightedSets
from tocsin.llm.words import Words


def weighted_shingles(texts: pa.Array, n_words: int) -> WeightedSets:
    """Return each text's distinct shingles with their counts.

    A text with fewer than ``n_words`` words is treated as one shingle.
    """
    ngrams = Words.folded(texts).grams(n_words, pad_short=True)
    order, starts, counts = group_hashes_by_run(ngrams.hashes, ngrams.texts)
    return WeightedSets(
        ngrams.hashes[order[starts]], counts, ngrams.texts[order[starts]], len(texts)
    )


def hash_shingle_occurrences(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a distinct hash for each shingle occurrence in a text, along with the text's index.

    The unweighted Jaccard similarity of these sets equals the weighted similarity of the shingles.
    """
    shingles = weighted_shingles(texts, n_words)
    shingle_indices, occurrence_indices = expand_runs(shingles.weights)
    return (
        derive_hashes(shingles.hashes[shingle_indices], occurrence_indices),
        shingles.sets[shingle_indices],
    )


def weighted_jaccard(left: pa.Array, right: pa.Array, n_words: int) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of texts, or 0 if either has no words."""
    ngrams = Words.folded(pa.concat_arrays([left, right])).grams(
        n_words, pad_short=True
    )
    sides, pair_indices = np.divmod(ngrams.texts, len(left))
    order, starts, counts = group_hashes_by_run(ngrams.hashes, pair_indices)
    right_counts = np.add.reduceat(sides[order], starts)
    intersection = np.bincount(
        pair_indices[order[starts]],
        np.minimum(right_counts, counts - right_counts),
        len(left),
    )
    return intersection / np.maximum(
        np.bincount(pair_indices, minlength=len(left)) - intersection, 1
    )

"""TF-IDF vectors with supervised term weighting, over all terms in a set of labelled examples.

Toxic and clean texts differ in only a few words per hundred, so nearest neighbours under plain
TF-IDF merely share a topic. Weighting terms by their association with the label (Debole and
Sebastiani, 2003) corrects this. An extra length term holds the total word count, so that one toxic
word in a thousand gives a different vector direction from one in ten.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tocsin.llm.arrays import HashTable, group_hashes_by_run, run_sums
from tocsin.llm.block_max import SparseRows
from tocsin.llm.tasks import Columns, sum_by_key
from tocsin.llm.words import Words

# A term is a whole word or a stem (a prefix of one of these lengths) that matches related forms.
_STEM_CHARS = (4, 5, 6, 7)
# The assumed frequency ratio of a discriminative term in positive versus negative texts, and the
# prior odds that a term is discriminative rather than neutral.
_TELLING_LIFT, _PRIOR_ODDS = 100, 0.003
# Weight of a neutral term, relative to 1 for a term that is certainly discriminative.
_NEUTRAL_WEIGHT = 0.002
# IDF floor. The length term occurs in nearly every text, so its IDF would otherwise be 0.
_MIN_IDF = 0.01
# Sentinel key that stores the total word count alongside the term counts.
_TOTAL_WORDS_KEY = 0


class Vocabulary:
    """Maps term hashes to ids, most discriminative first. The length term has the last id."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes) + 1
        self._hashes = hashes
        term_ids = np.arange(len(hashes), dtype=np.int32)
        self._numbers = HashTable(hashes, term_ids, default=len(hashes))

    def __reduce__(self) -> tuple:
        """Serialise only the hashes, since the hash table is several times larger."""
        return Vocabulary, (self._hashes,)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices, term ids and term frequencies.

        Each word counts towards the length term and its most discriminative known term, if any.
        """
        words = Words.folded(texts)
        length_term_id = self.size - 1
        term_ids = np.full(len(words.starts), length_term_id)
        for word_indices, hashes in _terms(words):
            term_ids[word_indices] = np.minimum(
                term_ids[word_indices], self._numbers[hashes]
            )
        length_keys = np.flatnonzero(words.counts) * self.size + length_term_id
        keys = np.append(words.texts() * self.size + term_ids, length_keys)
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, term_ids = np.divmod(keys, self.size)
        return (
            text_indices,
            term_ids,
            np.where(term_ids == length_term_id, words.counts[text_indices], counts),
        )

    def vectors(self, texts: pa.Array, term_weights: np.ndarray) -> SparseRows:
        """Return an L2-normalised sparse vector per text. Texts without words have no entries."""
        text_indices, term_ids, counts = self.counts(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return unit_vectors(offsets, term_ids, counts, term_weights)


def unit_vectors(
    offsets: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    term_weights: np.ndarray,
) -> SparseRows:
    """Weight each text's term counts and L2-normalise the resulting vector."""
    weights = np.multiply(counts, term_weights[term_ids], dtype=float)
    weights /= np.repeat(
        np.sqrt(run_sums(weights**2, offsets, float)), np.diff(offsets)
    )
    return SparseRows(offsets, term_ids, weights)


def fit_term_weights(examples: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Fit a vocabulary and term weights from the ``text`` and ``positive`` columns.

    Each term is weighted by the posterior probability that it indicates the positive class.
    Occurrences in positive texts raise that probability, and those in negative texts lower it.
    """
    schema = "term long, n_positive long, n_negative long"
    term_counts = sum_by_key(
        examples, _count_document_frequencies, schema, ["term"]
    ).toArrow()
    term_hashes, n_positive, n_negative = (
        column.to_numpy() for column in term_counts.columns
    )
    is_total = term_hashes == _TOTAL_WORDS_KEY
    positive_rate = (n_positive[is_total].sum() + 1) / (
        (n_positive + n_negative)[is_total].sum() + 2
    )
    log_odds = (
        np.log(_PRIOR_ODDS)
        + n_positive * np.log(_TELLING_LIFT)
        - (n_positive + n_negative) * np.log1p(positive_rate * (_TELLING_LIFT - 1))
    )
    order = np.lexsort((term_hashes, -log_odds))
    order = order[~is_total[order]]
    posterior = (1 + np.tanh(log_odds[order] / 2)) / 2
    weights = _NEUTRAL_WEIGHT + (1 - _NEUTRAL_WEIGHT) * posterior
    return Vocabulary(term_hashes[order].view(np.uint64)), np.append(weights, 1.0)


def inverse_document_frequencies(
    texts: DataFrame, vocabulary_bc: "Broadcast[Vocabulary]"
) -> np.ndarray:
    """Compute each term's smoothed IDF: log(max document frequency / its document frequency)."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        return np.unique(
            vocabulary_bc.value.counts(chunk["text"])[1], return_counts=True
        )

    doc_counts = sum_by_key(texts, count_chunk, "term long, n long", ["term"]).toArrow()
    frequencies = np.ones(vocabulary_bc.value.size)
    frequencies[doc_counts["term"].to_numpy()] += doc_counts["n"].to_numpy()
    return np.maximum(np.log(frequencies.max() / frequencies), _MIN_IDF)


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for whole words, then for each stem length."""
    yield np.arange(len(words.starts)), words.hashes()
    for n_chars in _STEM_CHARS:
        word_indices = np.flatnonzero(words.ends - words.starts > n_chars)
        yield word_indices, words.hashes(n_chars)[word_indices]


def _count_document_frequencies(examples: pa.RecordBatch) -> Columns:
    """Count term occurrences by label, counting each distinct word once per text."""
    words = Words.folded(examples["text"])
    word_to_text = words.texts()
    order, group_starts, _ = group_hashes_by_run(words.hashes(), word_to_text)
    dedup_mask = np.zeros(len(word_to_text), bool)
    dedup_mask[order[group_starts]] = True
    occurrences = [
        (
            word_to_text[dedup_mask],
            np.full(len(group_starts), _TOTAL_WORDS_KEY, np.uint64),
        )
    ]
    occurrences += [
        (word_to_text[indices][dedup_mask[indices]], hashes[dedup_mask[indices]])
        for indices, hashes in _terms(words)
    ]
    text_indices, term_hashes = map(np.concatenate, zip(*occurrences))
    order, group_starts, counts = group_hashes_by_run(term_hashes, text_indices)
    is_positive = examples["positive"].to_numpy(zero_copy_only=False)[
        text_indices[order[group_starts]]
    ]
    return term_hashes[order[group_starts]], counts * is_positive, counts * ~is_positive

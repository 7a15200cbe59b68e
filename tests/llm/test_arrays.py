"""Tests for the NumPy primitives against plain Python reference implementations."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace
from tocsin.llm.alignment import smith_waterman
from tocsin.llm.arrays import HashTable, lengths_to_offsets, mix64
from tocsin.llm.block_max import BlockMaxIndex, SparseRows
from tocsin.llm.darts import WeightedSets, minhash_signatures
from tocsin.llm.feistel import Permutation
from tocsin.llm.robust_covariance import chi_square_quantile
from tocsin.llm.shingles import weighted_jaccard
from tocsin.llm.words import Words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
short_texts = st.text("abé .\n", max_size=30)


@deterministic_settings
@given(st.lists(st.text(max_size=12) | short_texts, min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts += EDGE_CASE_TEXTS[1:]
    words = Words.as_written(pa.array(texts))
    expected = [split_on_whitespace(text) for text in texts]
    assert list(words.counts) == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), words.hashes(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hash_ for _, hash_ in pairs})
    )


def test_folded_words_ignore_case_and_punctuation_and_split_ideographs():
    hashes = Words.folded(pa.array(["Été, CHAUD!日本", "été chaud 日 本"])).hashes()
    assert list(hashes[:4]) == list(hashes[4:])


@deterministic_settings
@given(st.lists(st.tuples(short_texts, short_texts), min_size=1, max_size=5))
def test_weighted_jaccard_matches_reference(pairs):
    def count_shingles(text):
        words = re.findall(r"\w+", text)
        return Counter(
            tuple(words[i : i + 2]) for i in range(max(len(words) - 1, bool(words)))
        )

    shingle_counts = [
        (count_shingles(left), count_shingles(right)) for left, right in pairs
    ]
    expected = [(a & b).total() / max((a | b).total(), 1) for a, b in shingle_counts]
    assert list(weighted_jaccard(*map(pa.array, zip(*pairs)), 2)) == expected


@pytest.mark.parametrize("n_stored", [0, 1, 1000])
def test_hash_table_returns_stored_value_or_default(n_stored):
    hashes = mix64(np.arange(2000, dtype=np.uint64))
    table = HashTable(hashes[:n_stored], np.arange(n_stored), default=-1)
    assert list(table[hashes]) == [i if i < n_stored else -1 for i in range(2000)]


@pytest.mark.parametrize("scale", [0.01, 1, 500])
def test_minhash_estimates_weighted_jaccard(scale):
    weights = np.random.default_rng(0).exponential(scale, (2, 40))
    hashes = mix64(np.arange(40, dtype=np.uint64))
    sets = WeightedSets(np.tile(hashes, 2), weights.ravel(), np.repeat([0, 2], 40), 3)
    first, empty, second = minhash_signatures(sets, 4096)
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(jaccard, abs=0.025)
    assert np.isfinite(first).all() and np.isinf(empty).all()
    unbatched = minhash_signatures(
        WeightedSets(hashes, weights[0], np.zeros(40, int), 1), 4096
    )
    assert (unbatched[0] == first).all()


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_index_matches_brute_force(k):
    rng = np.random.default_rng(k)

    def generate_vectors(n):
        dense = rng.integers(1, 3, (n, 12)) * (rng.random((n, 12)) < 0.15)
        dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
        return dense, SparseRows(
            lengths_to_offsets((dense > 0).sum(axis=1)),
            dense.nonzero()[1],
            dense[dense > 0],
        )

    (dense_rows, rows), (dense_queries, queries) = generate_vectors(
        400
    ), generate_vectors(60)
    neighbours, cosines = BlockMaxIndex(rows, 12, block_rows=16).search(queries, k)
    scores = (dense_queries @ dense_rows.T).round(8)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    assert (neighbours[:, :400] == np.where(top_scores > 0, top_indices, -1)).all()
    np.testing.assert_allclose(cosines[:, :400], top_scores, atol=1e-7)


@deterministic_settings
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_smith_waterman_matches_full_dp_table(item, passage):
    def reference_score(words):
        table = np.zeros((len(item) + 1, len(words) + 1), int)
        for i, j in itertools.product(range(len(item)), range(len(words))):
            diagonal = table[i, j] + (2 if item[i] == words[j] else -1)
            table[i + 1, j + 1] = max(
                0, diagonal, table[i, j + 1] - 1, table[i + 1, j] - 1
            )
        return table.max()

    score, start, end, item_start, item_end = smith_waterman(
        np.array(item), np.array(passage)
    )
    assert score == reference_score(passage) == reference_score(passage[start:end])
    spans = np.array(item[item_start:item_end]), np.array(passage[start:end])
    assert smith_waterman(*spans).score == score


@pytest.mark.parametrize("size", [2, 3, 10, 257])
def test_permutation_step_is_invertible_with_no_fixed_points(size):
    permutation = Permutation(b"made up for this test", "tweak", size)
    permuted = [permutation.step(value, 1) for value in range(size)]
    assert (
        sorted(permuted)
        == list(range(size))
        == [permutation.step(v, -1) for v in permuted]
    )
    assert all(value != i for i, value in enumerate(permuted))


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 6))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 22.458], abs=1e-3)

"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lowercase letters with one space after each word. An n-gram packs four 16-bit
symbols into one integer, with the last symbol in the lowest bits, so a bit mask extracts its suffix
and a right shift extracts its context.
"""

import math

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import (
    HashTable,
    lengths_to_offsets,
    expand_runs,
    mix64,
    run_sums,
)
from tocsin.llm.words import CodePoints, folded_code

ORDER = 4
SYMBOL_BITS = 16
_SPACE = ord(" ")
# Code points beyond 16 bits are mapped into the surrogate range, which contains no letters.
_SURROGATES = range(0xD800, 0xE000)
# Approximate number of symbols per scoring window.
_WINDOW_SYMBOLS = 48


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the offsets of each text's n-grams.

    Texts without letters produce no n-grams.
    """
    characters = CodePoints(texts)
    symbols = characters.translated(_encode_char, np.uint16)
    in_word = symbols != _SPACE
    keep_mask = in_word | np.append(False, in_word[:-1])
    has_letter = run_sums(
        characters.translated(str.isalpha, bool), characters.bounds, bool
    )
    keep_mask &= np.repeat(has_letter, np.diff(characters.bounds))
    offsets = lengths_to_offsets(run_sums(keep_mask, characters.bounds))

    stream = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint16), symbols[keep_mask]])
    ngrams = np.zeros(offsets[-1], np.uint64)
    for step in range(ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= stream[step : step + len(ngrams)]
    # Truncate each text's leading context to one space so the previous text does not leak in.
    for position in range(ORDER - 2):
        indices = offsets[:-1][has_letter] + position
        ngrams[indices] = _suffixes(ngrams[indices], position + 2)
    return ngrams, offsets


def split_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's n-grams into evenly sized windows.

    Returns each window's text index, its position within that text, and the window offsets.
    """
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths // _WINDOW_SYMBOLS, 1)
    text_idx, positions = expand_runs(n_windows)
    window_offsets = np.append(
        offsets[text_idx] + positions * lengths[text_idx] // n_windows[text_idx],
        offsets[-1],
    )
    return text_idx, positions, window_offsets


class CharacterModel:
    """A model of one language, stored as sorted hash arrays of n-grams and contexts per order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the model from distinct n-grams and their counts."""
        self._tables = {}
        for order in range(ORDER, 0, -1):
            if order < ORDER:
                # Lower orders use continuation counts: the number of distinct preceding symbols.
                ngrams, counts = np.unique(_suffixes(ngrams, order), return_counts=True)
            discount = ney_discount(
                np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            )
            contexts, context_idx = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = (counts - discount) / totals[context_idx]
            backoff_weights = discount * np.bincount(context_idx) / totals
            self._tables[order] = (
                HashTable(
                    mix64(ngrams), discounted_probs.astype(np.float32), default=0
                ),
                HashTable(
                    mix64(contexts), backoff_weights.astype(np.float32), default=1
                ),
            )
        self.guessing_bits = math.log2(len(ngrams) + 1)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol, given its context."""
        probabilities = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            discounted_probs, backoff_weights = self._tables[order]
            suffixes = _suffixes(ngrams, order)
            probabilities *= backoff_weights[mix64(suffixes >> SYMBOL_BITS)]
            probabilities += discounted_probs[mix64(suffixes)]
        return -np.log2(probabilities)


def ney_discount(n1: int, n2: int) -> float:
    """Estimate Ney's discount from the number of n-grams seen once (``n1``) and twice (``n2``).

    Falls back to the conventional 0.75 if either is zero.
    """
    return n1 / (n1 + 2 * n2) if n1 and n2 else 0.75


def _encode_char(char: str) -> int:
    code = folded_code(char, "LM") or _SPACE
    return code if code < 1 << SYMBOL_BITS else _SURROGATES[code % len(_SURROGATES)]


def _suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * order) - 1)

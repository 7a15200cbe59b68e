"""Vectorised extraction of characters, words and word n-grams from texts into flat arrays."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, expand_runs, mix64

# Word delimiters in raw text: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# Kana and ideographs are written without spaces, so each counts as a word when texts are compared.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class CodePoints:
    """Concatenated code points of a batch of texts, with offsets. A line feed follows each text."""

    def __init__(self, texts: pa.Array):
        self.strings = texts.to_pylist()
        self.codes = np.frombuffer(
            "\n".join([*self.strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.strings])
        self._present = [
            *range(128),
            *np.unique(self.codes[self.codes >= 128]).tolist(),
        ]

    def translated(
        self, map_fn: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character through ``map_fn``, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [map_fn(chr(code)) for code in self._present]
        return lookup_table.take(self.codes)


def folded_code(char: str, categories: str = "LMN") -> int:
    """Return the lowercase code point of ``char``, or 0 if it is outside the given categories.

    The default Unicode categories are letters, marks and numbers.
    """
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0


class NGrams(NamedTuple):
    """Parallel arrays of each n-gram's hash, text index and starting word position in its text."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray


class Words:
    """Word spans for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into ``characters.codes``.
    """

    def __init__(
        self, characters: CodePoints, codes: np.ndarray, is_joinable: np.ndarray
    ):
        joins_next = is_joinable[:-1] & is_joinable[1:]
        in_word = codes != 0
        self.characters = characters
        self.starts = np.flatnonzero(in_word & np.append(True, ~joins_next))
        self.ends = np.flatnonzero(in_word & np.append(~joins_next, True)) + 1
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.counts = np.diff(self.bounds)
        # Polynomial rolling hash: each word's hash derives from the difference of two prefix sums.
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes * np.cumprod(np.full(len(codes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(codes), _GOLDEN_INVERSE))[self.starts]

    @classmethod
    def as_written(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace, preserving case and punctuation."""
        characters = CodePoints(texts)
        codes = characters.translated(
            lambda char: 0 if char in WHITE_SPACE else ord(char) + 1
        )
        return cls(characters, codes, codes != 0)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into alphanumeric words, ignoring case, punctuation and spacing."""
        characters = CodePoints(texts)
        codes = characters.translated(folded_code)
        is_non_cjk = (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        return cls(characters, codes, (codes != 0) & is_non_cjk)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters if given."""
        ends = (
            self.ends
            if max_chars is None
            else np.minimum(self.ends, self.starts + max_chars)
        )
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._unshift)

    def grams(self, n: int, *, pad_short: bool = False) -> NGrams:
        """Return all word n-grams.

        With ``pad_short``, a text with 1 to ``n - 1`` words produces a single padded n-gram.
        """
        ngram_counts = np.maximum(self.counts - n + 1, (self.counts > 0) * pad_short)
        text_indices, positions = expand_runs(ngram_counts)
        padded_hashes = np.zeros(len(self.starts) + n * len(self.counts), np.uint64)
        padded_hashes[np.arange(len(self.starts)) + n * self.texts()] = self.hashes()
        ngram_hashes = np.zeros(len(padded_hashes), np.uint64)
        for shift in range(n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[: len(padded_hashes) - shift] += padded_hashes[shift:]
        return NGrams(
            mix64(
                ngram_hashes[self.bounds[text_indices] + n * text_indices + positions]
            ),
            text_indices,
            positions,
        )

"""Token counting from a tokenizer file: ``tokenizers`` for .json, ``sentencepiece`` for .model.

No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens inside a text get
the library's default handling. Only the library for the file format in use needs to be installed.
"""

import hashlib
import importlib.metadata
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import run_sums

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


class TokenizerFile:
    """A tokenizer that is serialised as its file contents and loaded lazily on first use."""

    def __init__(self, path: str):
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in one of {sorted(_LIBRARIES)}: {path}"
            )
        self._library = _LIBRARIES[Path(path).suffix]
        self._content = Path(path).read_bytes()
        self._count = None

    def version(self) -> str:
        """Return a digest of the file and library version, which together determine the counts."""
        library_version = (
            f"{self._library} {importlib.metadata.version(self._library)}\n"
        )
        return hashlib.sha256(library_version.encode() + self._content).hexdigest()

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Return the number of tokens in each text."""
        if self._count is None:
            load_counter = (
                _load_huggingface_counter
                if self._library == "tokenizers"
                else _load_sentencepiece_counter
            )
            self._count = load_counter(self._content)
        return self._count(texts)


def _load_sentencepiece_counter(content: bytes) -> Callable[[pa.Array], Sequence[int]]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


def _load_huggingface_counter(content: bytes) -> Callable[[pa.Array], Sequence[int]]:
    import tokenizers

    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    if _splits_at_word_boundaries(json.loads(content)):
        return _CachedWordTokenCounter(count_tokens).of_texts
    return lambda texts: count_tokens(texts.to_pylist())


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer always splits before a space that follows a visible character."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token.get("rstrip")
            for token in config.get("added_tokens", [])
        )
    )


class _CachedWordTokenCounter:
    """Counts a text's tokens by summing per-word counts, which are cached to avoid re-encoding."""

    _MAX_WORDS, _MAX_WORD_CHARS = 500_000, 40

    def __init__(self, count_fn: Callable[[list[str]], list[int]]):
        self._count = count_fn
        self._known: dict[str, int] = {}

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        utf8 = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        follows_visible = (utf8[:-1] > ord(" ")) & (utf8[:-1] <= ord("~"))
        space_offsets = (
            text_offsets[0]
            + 1
            + np.flatnonzero(follows_visible & (utf8[1:] == ord(" ")))
        )
        word_offsets = np.sort(np.concatenate([text_offsets, space_offsets]))
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        dict_encoded = words.dictionary_encode()
        counts = self._of_words(dict_encoded.dictionary.to_numpy(zero_copy_only=False))
        return run_sums(
            counts[dict_encoded.indices.to_numpy()],
            np.searchsorted(word_offsets, text_offsets),
        )

    def _of_words(self, words: np.ndarray) -> np.ndarray:
        counts = np.array([self._known.get(word, -1) for word in words])
        miss_indices = np.flatnonzero(counts < 0)
        counts[miss_indices] = self._count(words[miss_indices].tolist())
        # Frequent words tend to appear early, so nothing is evicted once the cache is full.
        if len(self._known) < self._MAX_WORDS:
            new_entries = zip(words[miss_indices], counts[miss_indices].tolist())
            self._known.update(
                entry for entry in new_entries if len(entry[0]) <= self._MAX_WORD_CHARS
            )
        return counts

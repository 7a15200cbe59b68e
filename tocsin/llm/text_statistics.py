"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tocsin.llm.arrays import group_hashes_by_run, run_sums
from tocsin.llm.tasks import Columns, with_text_annotations
from tocsin.llm.words import WHITE_SPACE, Words, folded_code

_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts, computed over each row's full text (all 0 for null text):

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``n_letters`` and ``n_capitals``: letters (including combining marks) and capitals.
    """
    return with_text_annotations(
        docs, _count, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _count(texts: pa.Array) -> Columns:
    words = Words.as_written(texts)
    characters = words.characters
    n_symbols, n_letters, n_capitals = (
        run_sums(characters.translated(predicate, bool), characters.bounds)
        for predicate in (
            _SYMBOLS.__contains__,
            lambda char: folded_code(char, "LM") > 0,
            str.isupper,
        )
    )
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in characters.strings
    ]
    return (
        words.counts,
        run_sums(words.ends - words.starts, words.bounds),
        n_symbols,
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        run_sums(_in_repeated_window(words), words.bounds),
        [len(lines) for lines in lines_per_text],
        n_letters,
        n_capitals,
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    ngrams = words.grams(_WINDOW_WORDS)
    order, _, counts = group_hashes_by_run(ngrams.hashes, ngrams.texts)
    repeated_indices = order[np.repeat(counts > 1, counts)]
    window_starts = (
        words.bounds[ngrams.texts[repeated_indices]] + ngrams.places[repeated_indices]
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[window_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered

"""Local alignment of two sequences of words (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Score for a matching word; a substitution, insertion or deletion costs 1.
MATCH_SCORE = 2
# Minimum matching words for a moved clause; shorter matches are treated as common phrases.
_CLAUSE_WORDS = 4


class Alignment(NamedTuple):
    """An alignment score with the aligned spans of the passage and the item."""

    score: int
    start: int
    end: int
    item_start: int
    item_end: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``item`` and ``passage``.

    The scoring matrix is computed one row at a time, so memory is linear. Each cell packs its score
    and alignment start as ``score * scale + start``, which avoids a traceback.
    """
    n_rows = len(item) + 1
    columns = np.arange(len(passage) + 1)
    scale = n_rows * len(columns)
    initial_row = columns * n_rows
    gap_penalties = columns * scale
    row = initial_row
    best = 0
    best_end = 0
    best_item_end = 0
    for item_end, word in enumerate(item, 1):
        candidates = np.maximum(initial_row + item_end, row - scale)
        diagonal = row[:-1] + np.where(passage == word, MATCH_SCORE * scale, -scale)
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        end = row.argmax()
        if row[end] // scale > best // scale:
            best = int(row[end])
            best_end = int(end)
            best_item_end = item_end
    start, item_start = divmod(best % scale, n_rows)
    return Alignment(best // scale, start, best_end, item_start, best_item_end)


def clause_alignments(item: np.ndarray, passage: np.ndarray) -> list[Alignment]:
    """Return the best alignment, followed by those of moved clauses (Waterman and Eggert, 1987).

    Both inputs are arrays of word hashes. Each word is matched in at most one alignment.
    """
    alignments = [smith_waterman(item, passage)]
    item, passage = item.copy(), passage.copy()
    while (last := alignments[-1]).score >= MATCH_SCORE * _CLAUSE_WORDS:
        item[last.item_start : last.item_end], passage[last.start : last.end] = 0, 1
        if np.count_nonzero(item) < _CLAUSE_WORDS:
            return alignments
        alignments.append(smith_waterman(item, passage))
    return alignments[:-1] or alignments

"""Array helpers for hashes and for ragged data, where many short runs share one flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a zero-based index."""
    return mix64(hashes + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def group_hashes_by_run(
    hashes: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes within each run.

    Returns the sort indices that make groups contiguous, each group's start offset in that order,
    and each group's size.
    """
    keys = derive_hashes(hashes, run_ids)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(
        np.concatenate([np.ones(len(keys[:1]), bool), keys[1:] != keys[:-1]])
    )
    return order, starts, np.diff(starts, append=len(keys))


class HashIndex:
    """An index over a sorted array of distinct, well-mixed hashes.

    The hashes are uniformly distributed, so a directory keyed on their leading bits makes lookups
    several times faster than binary search.
    """

    def __init__(self, sorted_hashes: np.ndarray):
        n_bits = len(sorted_hashes).bit_length() + 1
        self._shift = 64 - n_bits
        slot_counts = np.bincount(self._slots(sorted_hashes), minlength=1 << n_bits)
        self._directory = lengths_to_offsets(slot_counts).astype(np.int32)
        self._hashes = np.append(sorted_hashes, ~np.uint64(0))

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or ``len(self)`` if it is not in the index."""
        positions = self._directory[self._slots(hashes)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(self._hashes[positions] == hashes, positions, len(self))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


class HashTable:
    """A hash-to-value mapping backed by a :class:`HashIndex`, with a default for missing hashes."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(hashes)
        self._index = HashIndex(hashes[order])
        self._values = np.append(values[order], values.dtype.type(default))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[self._index.find(hashes)]

"""A Bloom filter of 64-bit hashes, built with Spark and queried with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 4
_BITS_PER_HASH = 256
# Cap the size at 16 MB. An overfull filter gives more false positives, but never false negatives.
_MAX_BITS = 1 << 27


class BloomFilter:
    """A Bloom filter that uses double hashing.

    Probe ``i`` tests bit ``low + i * high``, where ``low`` and ``high`` are the halves of the hash.
    """

    def __init__(self, bitset: np.ndarray):
        self._cells = bitset

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of hashes that may be in the filter, including false positives."""
        positions = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bits = (hashes + probe * (hashes >> 32)) & np.uint64(
                64 * len(self._cells) - 1
            )
            hits = np.flatnonzero(
                self._cells[(bits >> 6).view(np.int64)] >> (bits & 63) & 1 != 0
            )
            positions, hashes = positions[hits], hashes[hits]
        return positions


def build_bloom_filter(hashes: DataFrame, n_hashes: int) -> BloomFilter:
    """Build a filter from a single column of well-mixed longs, sized for about ``n_hashes``."""
    n_bits = min(_MAX_BITS, _BITS_PER_HASH << n_hashes.bit_length())
    probes = (
        f"transform(sequence(0, {_NUM_PROBES - 1}), i -> low + i * high & {n_bits - 1})"
    )
    nonzero_cells = (
        hashes.toDF("hash")
        .selectExpr(
            f"hash & {2**32 - 1} AS low", "shiftrightunsigned(hash, 32) AS high"
        )
        .selectExpr(f"explode({probes}) AS bit")
        .groupBy(F.expr("bit div 64").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.uint64)
    bitset[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(bitset)

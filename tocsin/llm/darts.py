"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

Each element has a weight-by-rank plane containing darts: points of a unit-rate Poisson process,
derived from hashes. A dart hits a set if it falls below the weight of its element. Each dart is
assigned to one signature coordinate, and each coordinate keeps its minimum-rank hit. The
probability that two signatures match in a coordinate equals the weighted Jaccard similarity.

Only ranks up to about ``k log k`` divided by the set's total weight matter, so a signature of ``k``
coordinates costs about ``k log k + n`` hashes for ``n`` elements, instead of ``k * n``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tocsin.llm.arrays import derive_hashes, expand_runs

# Poisson lookup table: maps the top 16 bits of a unit-area cell's hash to its dart count.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
# Sketch sets in small batches so that their darts fit in the CPU cache.
_SETS_PER_BATCH = 32


class WeightedSets(NamedTuple):
    """Parallel arrays of each element's hash, weight and set index in ``range(n_sets)``."""

    hashes: np.ndarray
    weights: np.ndarray
    sets: np.ndarray
    n_sets: int


def minhash_signatures(weighted_sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Return one row per set with each coordinate's minimum dart rank (infinity for empty sets)."""
    hashes, weights, set_ids, n_sets = weighted_sets
    total_weights = np.bincount(set_ids, weights, n_sets)
    signatures = np.full((n_sets, n_coordinates), np.inf)
    # Enough darts to fill every coordinate for 95% of sets; the rest retry with twice as many.
    n_darts = n_coordinates * (math.log(n_coordinates) + 3)
    while len(set_ids):
        batch_ids = np.unique(set_ids, return_inverse=True)[1] // _SETS_PER_BATCH
        for batch_id in range(batch_ids.max() + 1):
            indices = np.flatnonzero(batch_ids == batch_id)
            row_offsets = set_ids[indices] * n_coordinates
            for element_idx, ranks, dart_hashes in _generate_darts(
                hashes[indices],
                weights[indices],
                n_darts / total_weights[set_ids[indices]],
            ):
                coordinates = ((dart_hashes & 0xFFFF) * n_coordinates >> 16).view(
                    np.int64
                )
                np.minimum.at(
                    signatures.reshape(-1),
                    row_offsets[element_idx] + coordinates,
                    ranks,
                )
        needs_retry = np.isinf(signatures).any(axis=1)[set_ids]
        hashes = hashes[needs_retry]
        weights = weights[needs_retry]
        set_ids = set_ids[needs_retry]
        n_darts *= 2
    return signatures


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield element indices, ranks and hashes of darts below each element's weight and rank limit.

    The plane is divided into regions whose sides double along both axes, and each region into
    unit-area cells that are wide at high weights and tall at high ranks. As a result, few cells
    extend past the limits, regardless of the scale of the weights.
    """
    for width in _region_sizes(weights.max()):
        candidate_idx = np.flatnonzero(weights > width - 1)
        for height in _region_sizes(max_ranks[candidate_idx].max()):
            active_idx = candidate_idx[max_ranks[candidate_idx] > height - 1]
            aspect_ratio = width / height
            # How far each element extends into the region, measured in cells.
            x_extent = np.minimum(
                (weights[active_idx] - (width - 1)) / aspect_ratio, height
            )
            y_extent = np.minimum(
                (max_ranks[active_idx] - (height - 1)) * aspect_ratio, width
            )
            n_rows = np.ceil(y_extent).astype(np.int64)
            element_idx, cell_idx = expand_runs(
                np.ceil(x_extent).astype(np.int64) * n_rows
            )
            column, row = np.divmod(cell_idx, n_rows[element_idx])

            region_id = np.array([width.bit_length() << 16 | height.bit_length()])
            cell_hashes = derive_hashes(
                derive_hashes(hashes[active_idx], region_id)[element_idx],
                column * width + row,
            )
            cell_idx, dart_idx = expand_runs(
                _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
            )
            dart_hashes = derive_hashes(cell_hashes[cell_idx], dart_idx)
            element_idx = element_idx[cell_idx]
            # A dart's hash provides 32 bits for its rank, 16 for weight and 16 for coordinate.
            x = column[cell_idx] + (dart_hashes >> 16 & 0xFFFF).view(np.int64) / 2.0**16
            y = row[cell_idx] + (dart_hashes >> 32).view(np.int64) / 2.0**32
            hit_idx = np.flatnonzero(
                (x < x_extent[element_idx]) & (y < y_extent[element_idx])
            )
            yield active_idx[element_idx[hit_idx]], height - 1 + y[
                hit_idx
            ] / aspect_ratio, dart_hashes[hit_idx]


def _region_sizes(limit: float) -> list[int]:
    """Return region sizes 1, 2, 4, ... covering 0 to ``limit``; each region starts at size - 1."""
    return [1 << exponent for exponent in range(math.ceil(limit).bit_length())]

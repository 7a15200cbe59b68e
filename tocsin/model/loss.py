"""Distributed computation of the softmax training loss, gradient and Hessian.

Rows are packed once into small dense blocks. In each pass, a task reduces its blocks to one short
vector per objective, and the vectors are summed by tree aggregation. Nothing else is shuffled, and
all objectives share the same scan.

The loss and gradient are always exact. The full Hessian is quadratic in the number of classes, so
it is returned in three parts that scale linearly: the Hessian over the most frequent classes, a
diagonal block for each remaining class, and exact Hessian-vector products for a few directions.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.sources.scratch import checkpoint, materialise

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCKS = "model_no long, labels binary, terms binary"
_SUMS = "objective long, part long, sums binary"
# Rows per block, chosen so that intermediate arrays fit in the CPU cache.
_BLOCK_ROWS = 512
# Maximum number of vectors per objective summed at one node of the aggregation tree.
_FAN_IN = 32
# Number of most frequent classes for which all pairwise Hessian blocks are computed.
COUPLED_CLASSES = 24


class Standardisation(NamedTuple):
    """Parameters for standardising features as ``(value - mean) * factor``."""

    means: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class Objective:
    """One model's class-weighted mean log loss plus the L2 term ``penalty / 2 * sum(coef ** 2)``.

    ``start`` optionally provides warm-start weights known to be near the minimum.
    """

    model_no: int
    standardisation: Standardisation
    class_counts: np.ndarray
    class_weights: np.ndarray
    penalty: float
    start: np.ndarray | None = None

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of the weight matrix: one row per class, with the intercept first."""
        return len(self.class_counts), 1 + len(self.standardisation.means)


class LossEvaluation(NamedTuple):
    """An objective's value and its derivatives with respect to the weights, flattened by class.

    ``hessian`` covers the coupled classes; ``own_blocks`` has a diagonal block per remaining class.
    ``products`` has one row per requested direction: the full Hessian times that direction.
    """

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    own_blocks: np.ndarray
    products: np.ndarray


class EvaluationRequest(NamedTuple):
    """An objective, the weights to evaluate it at, and directions shaped like those weights."""

    objective: Objective
    weights: np.ndarray
    directions: Sequence[np.ndarray] = ()


def pack_blocks(
    matrix: DataFrame, standardisations: Mapping[int, Standardisation]
) -> DataFrame:
    """Persist rows of model number, class index and features as blocks for :func:`evaluate`.

    Serialising individual rows to Python takes four times as long as the computation, so packing
    pays that cost once instead of on every pass. Multiple models are partitioned by ``model_no``
    so that partition pruning skips those that have converged. A single model has nothing to prune
    and uses a checkpoint, which is faster to read.
    """
    blocks_df = matrix.mapInArrow(partial(_pack_partition, standardisations), _BLOCKS)
    if len(standardisations) == 1:
        return checkpoint(blocks_df)
    return materialise(blocks_df, partition_by=["model_no"])


def evaluate(
    blocks_df: DataFrame, probes: Mapping[int, EvaluationRequest]
) -> dict[int, LossEvaluation]:
    """Evaluate all requests in ``probes`` in one pass over the blocks."""
    model_nos = ", ".join(
        {str(request.objective.model_no) for request in probes.values()}
    )
    filtered_df = blocks_df.filter(f"model_no IN ({model_nos})")
    sums_df = filtered_df.mapInArrow(partial(_sum_partition, probes), _SUMS)
    n_partitions = blocks_df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        regrouped_df = sums_df.withColumn("part", F.expr(f"part div {_FAN_IN}"))
        sums_df = regrouped_df.groupBy("objective", "part").applyInArrow(
            _merge_partial_sums, _SUMS
        )
    totals = defaultdict(float)
    for key, _, vector in sorted(sums_df.collect()):
        totals[key] = totals[key] + np.frombuffer(vector)
    return {
        key: _build_evaluation(totals[key], request) for key, request in probes.items()
    }


def _pack_partition(
    standardisations: Mapping[int, Standardisation], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        model_nos, labels, *columns = (column.to_numpy() for column in batch.columns)
        features = np.stack(columns)
        blocks = []
        for model_no in np.unique(model_nos).tolist():
            means, factors = standardisations[model_no]
            model_rows = np.flatnonzero(model_nos == model_no)
            for rows in np.array_split(
                model_rows, math.ceil(len(model_rows) / _BLOCK_ROWS)
            ):
                terms = np.ones((1 + len(means), len(rows)), np.float32)
                terms[1:] = (features.take(rows, axis=1) - means[:, None]) * factors[
                    :, None
                ]
                packed_labels = labels[rows].astype(np.int32).tobytes()
                blocks.append(
                    dict(model_no=model_no, labels=packed_labels, terms=terms.tobytes())
                )
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)


def _sum_partition(
    probes: Mapping[int, EvaluationRequest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys_by_model = defaultdict(list)
    for key, request in probes.items():
        keys_by_model[request.objective.model_no].append(key)
    totals = defaultdict(float)
    for batch in batches:
        for model_no, packed_labels, packed_terms in zip(*batch.columns):
            labels = np.frombuffer(packed_labels.as_buffer(), np.int32)
            terms = np.frombuffer(packed_terms.as_buffer(), np.float32).reshape(
                -1, len(labels)
            )
            for key in keys_by_model[model_no.as_py()]:
                totals[key] += _sum_block(probes[key], terms.astype(float), labels)
    if totals:
        partition_ids = [TaskContext.get().partitionId()] * len(totals)
        vectors = [total.tobytes() for total in totals.values()]
        yield pa.record_batch(
            {"objective": list(totals), "part": partition_ids, "sums": vectors}
        )


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    total = sum(map(np.frombuffer, sorted(parts["sums"].to_pylist())))
    return parts.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()]))


def _sum_block(
    request: EvaluationRequest, terms: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sum the loss, gradient and curvature over a block. Each column of ``terms`` is one sample."""
    objective, weights, directions = request
    label_indices = labels, np.arange(len(labels))
    row_weights = objective.class_weights[labels]
    margins = weights @ terms
    margins -= margins.max(axis=0)
    exp_margins = np.exp(margins)
    exp_sum = exp_margins.sum(axis=0)
    loss = row_weights @ (np.log(exp_sum) - margins[label_indices])
    probabilities = exp_margins / exp_sum

    # The Hessian dominates the cost and only sets the search direction, so float32 is enough.
    # Clipping keeps products out of the subnormal range, where arithmetic is slow.
    clipped = np.maximum(probabilities, 1e-12)
    rare = clipped[COUPLED_CLASSES:]
    pooled = np.vstack([clipped[:COUPLED_CLASSES], rare.sum(axis=0)])[: len(clipped)]
    term_products = _pair_products(terms, 0).T
    coupled = _pair_products(pooled * np.sqrt(row_weights), 1) @ term_products
    diag = (rare * (1 - rare) * row_weights).astype(np.float32) @ term_products

    products = []
    for direction in directions:
        margin_deltas = direction @ terms
        margin_deltas -= (probabilities * margin_deltas).sum(axis=0)
        products.append((probabilities * margin_deltas * row_weights) @ terms.T)

    probabilities[label_indices] -= 1
    gradient = (probabilities * row_weights) @ terms.T
    return np.concatenate(
        [np.ravel(part) for part in (loss, gradient, *products, coupled, diag)]
    )


def _pair_products(rows: np.ndarray, offset: int) -> np.ndarray:
    """Return ``rows[a] * rows[b]`` for all ``b >= a + offset``, in ``np.triu_indices`` order."""
    rows = rows.astype(np.float32)
    return np.concatenate([row * rows[i + offset :] for i, row in enumerate(rows)])


def _build_evaluation(sums: np.ndarray, request: EvaluationRequest) -> LossEvaluation:
    objective, weights, directions = request
    n_classes, n_terms = weights.shape
    means = sums / (objective.class_counts @ objective.class_weights)
    split_indices = np.cumsum([1, weights.size, weights.size * len(directions)])
    (loss,), gradient, products, curvature = np.split(means, split_indices)
    i, j = np.triu_indices(n_terms)
    blocks = np.zeros((len(curvature) // len(i), n_terms, n_terms))
    blocks[:, i, j] = blocks[:, j, i] = curvature.reshape(-1, len(i))

    # The off-diagonal block for classes a and b is -E[p_a p_b x x']. Probabilities sum to 1, so a
    # diagonal block is minus the sum of the others in its row, with rare classes pooled into one.
    n_pooled = min(n_classes, COUPLED_CLASSES + 1)
    n_coupled = min(n_classes, COUPLED_CLASSES)
    a, b = np.triu_indices(n_pooled, 1)
    hessian = np.zeros((n_pooled, n_terms, n_pooled, n_terms))
    hessian[a, :, b, :] = hessian[b, :, a, :] = -blocks[: len(a)]
    diag = np.arange(n_pooled)
    hessian[diag, :, diag, :] = -hessian.sum(axis=2)
    hessian = hessian[:n_coupled, :, :n_coupled].reshape(n_coupled * n_terms, -1)

    penalties = np.tile([0.0] + [objective.penalty] * (n_terms - 1), n_classes)
    return LossEvaluation(
        loss + penalties @ weights.ravel() ** 2 / 2,
        gradient + penalties * weights.ravel(),
        hessian + np.diag(penalties[: len(hessian)]),
        blocks[len(a) :] + np.diag(penalties[:n_terms]),
        products.reshape(-1, weights.size)
        + penalties * np.reshape(directions, (-1, weights.size)),
    )

"""k-nearest-neighbour toxicity scoring, with the neighbours returned as evidence for each score.

The labelled examples are a bounded sample, so they are broadcast and scoring needs no shuffle.
"""

import pickle
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.arrays import lengths_to_offsets
from tocsin.llm.block_max import BlockMaxIndex, SparseRows
from tocsin.llm.tasks import (
    Columns,
    with_text_annotations,
    flat_map_chunks,
    broadcast_model,
    sanitise_text,
)
from tocsin.llm.tf_idf import (
    Vocabulary,
    inverse_document_frequencies,
    unit_vectors,
    fit_term_weights,
)
from tocsin.llm.words import Words
from tocsin.sources.scratch import materialise

# Votes are weighted by 1 / (distance + _SMOOTHING)^2, so an exact match does not dominate.
_SMOOTHING = 0.1
_SHINGLE_SIZE = 5
_EXAMPLES_PER_BATCH = 500


class ExampleIndex:
    """Nearest-neighbour index of examples, with ``doc_ids`` and ``labels`` aligned to its rows.

    Examples are serialised as compressed term counts, from which each worker builds the index once.
    """

    def __init__(
        self, vocabulary: Vocabulary, term_weights: np.ndarray, rows: pa.Table
    ):
        self.vocabulary = vocabulary
        self.term_weights = term_weights
        # Group examples with similar length-term weights into blocks to tighten block-max bounds.
        length_weights = []
        for batch in rows.to_batches(_EXAMPLES_PER_BATCH):
            offsets, _, weights = unit_vectors(*_to_csr_arrays(batch), term_weights)
            length_weights.extend(
                np.append(0, weights)[offsets[1:]] * (np.diff(offsets) > 0)
            )
        rows = rows.take(
            np.lexsort((rows["fingerprint"], rows["doc_id"], length_weights))
        )
        self.doc_ids = rows["doc_id"].to_numpy()
        self.labels = rows["toxic"].to_numpy()
        batches = rows.combine_chunks().to_batches(_EXAMPLES_PER_BATCH)
        self._packed = [
            zlib.compress(pickle.dumps(_to_csr_arrays(batch)), 1) for batch in batches
        ]
        self.n_batches = len(batches)
        self._index = None

    def vectors(self, batch_id: int) -> SparseRows:
        """Return the unit vectors for one batch of examples."""
        return unit_vectors(
            *pickle.loads(zlib.decompress(self._packed[batch_id])), self.term_weights
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's ``k`` nearest examples."""
        if self._index is None:
            empty_rows = SparseRows(
                np.zeros(1, int), np.empty(0, np.int32), np.empty(0)
            )
            offsets, term_ids, weights = zip(
                empty_rows, *map(self.vectors, range(self.n_batches))
            )
            offsets = lengths_to_offsets(
                np.concatenate([np.diff(part) for part in offsets])
            )
            term_ids = np.concatenate(term_ids)
            weights = np.concatenate(weights)
            self._index = BlockMaxIndex(
                SparseRows(offsets, term_ids, weights), self.vocabulary.size
            )
        return self._index.search(queries, k)

    def toxic_shares(self, rows: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return each text's distance-weighted share of toxic votes, or 0 without neighbours."""
        weights = (rows >= 0) / (1 - similarities + _SMOOTHING) ** 2
        toxic_votes = (weights * np.append(self.labels, 0)[rows]).sum(axis=1)
        return toxic_votes / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated k-NN model whose toxicity log-odds are ``intercept + slope * toxic_share``."""

    shared: "Broadcast[Examples]"
    n_neighbours: int
    intercept: float
    slope: float

    @property
    def examples(self) -> ExampleIndex:
        return self.shared.value


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_neighbours: int = 15,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Fit a k-NN model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` documents per class are sampled by id hash, and all their terms are
    indexed. Exact duplicates and most near-duplicates are removed. Document frequencies come from
    all of ``docs``. Votes are calibrated by Platt scaling on leave-one-out predictions, reweighted
    to the original class proportions.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. If there are no
    examples, every text scores 0.
    """
    texts = docs.select("doc_id", sanitise_text())
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = materialise(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = _sample_examples(texts, valid_labels, max_examples)
    vocabulary, supervised_weights = fit_term_weights(
        sample.selectExpr("text", "toxic = 1 AS positive")
    )
    spark = docs.sparkSession
    vocabulary_bc = broadcast_model(spark, vocabulary)
    idf = inverse_document_frequencies(texts.select("text"), vocabulary_bc)

    examples_df = (
        _with_term_counts(sample, vocabulary_bc)
        .orderBy("doc_id")
        .limit(2 * max_examples)
    )
    examples = ExampleIndex(
        vocabulary, (idf * supervised_weights).astype(np.float32), examples_df.toArrow()
    )
    examples_bc = broadcast_model(spark, examples)
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    leave_one_out_df = flat_map_chunks(
        spark.range(examples.n_batches),
        lambda chunk: _leave_one_out_shares(
            examples_bc.value, chunk["id"].to_pylist(), n_neighbours
        ),
        "row long, share double",
    )
    vote_shares = leave_one_out_df.toArrow().sort_by("row")["share"].to_numpy()
    return ToxicityModel(
        examples_bc,
        n_neighbours,
        *_fit_platt_scaling(vote_shares, examples.labels, class_counts),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``evidence`` columns, computed solely from each row's full text.

    The score is the probability that the text is toxic. The evidence lists the nearest examples in
    descending order of exact cosine similarity, each with its ``doc_id`` and ``toxic`` label. Ties
    are broken by the fixed index order. A text without words has no evidence and is scored as
    having no toxic votes.
    """
    schema = (
        "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
    )
    return with_text_annotations(docs, lambda texts: _score_texts(texts, model), schema)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> Columns:
    examples = model.examples
    vectors = examples.vocabulary.vectors(texts, examples.term_weights)
    rows, similarities = examples.search(vectors, model.n_neighbours)
    is_match = rows >= 0
    neighbours = pa.StructArray.from_arrays(
        [
            examples.doc_ids[rows[is_match]],
            examples.labels[rows[is_match]],
            similarities[is_match],
        ],
        ["doc_id", "toxic", "cosine"],
    )
    return (
        _logistic(
            model.intercept + model.slope * examples.toxic_shares(rows, similarities)
        ),
        pa.ListArray.from_arrays(lengths_to_offsets(is_match.sum(axis=1)), neighbours),
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents per class and deduplicate by MinHash fingerprint.

    Each of the two broadcasts holds at most ``2 * max_examples`` ids.
    """
    class_samples = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (0, 1)
    )
    sampled_texts = texts.join(
        F.broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
    )
    sample = materialise(
        with_text_annotations(sampled_texts, _minhash_fingerprints, "fingerprint long")
    )
    canonical_ids = sample.groupBy("toxic", "fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = sample.join(
        F.broadcast(canonical_ids.select("doc_id").distinct()), "doc_id", "semi"
    )
    return deduplicated.dropDuplicates(["doc_id", "text"])


def _minhash_fingerprints(texts: pa.Array) -> Columns:
    """Return each text's minimum shingle hash, which near-duplicates usually share."""
    shingles = Words.folded(texts).grams(_SHINGLE_SIZE, pad_short=True)
    min_hashes = np.full(len(texts), ~np.uint64(0))
    np.minimum.at(min_hashes, shingles.texts, shingles.hashes)
    return [min_hashes]


def _with_term_counts(
    sample: DataFrame, vocabulary: "Broadcast[Vocabulary]"
) -> DataFrame:
    def count_terms(texts: pa.Array) -> Columns:
        text_indices, *columns = vocabulary.value.counts(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return [
            pa.ListArray.from_arrays(offsets, column.astype(np.int32))
            for column in columns
        ]

    return with_text_annotations(
        sample, count_terms, "terms array<int>, counts array<int>"
    ).drop("text")


def _to_csr_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch to CSR arrays: row offsets, term ids and counts."""
    offsets = lengths_to_offsets(rows["terms"].value_lengths().to_numpy())
    return offsets, *(rows[name].flatten().to_numpy() for name in ("terms", "counts"))


def _leave_one_out_shares(
    examples: ExampleIndex, batch_ids: list[int], k: int
) -> Columns:
    """Return the row index and leave-one-out toxic vote share of each example in the batches."""
    batch_results = []
    for batch_id in batch_ids:
        rows, similarities = examples.search(examples.vectors(batch_id), k + 1)
        query_rows = batch_id * _EXAMPLES_PER_BATCH + np.arange(len(rows))
        not_self = rows != query_rows[:, None]
        neighbour_rows = np.where(not_self & (not_self.cumsum(axis=1) <= k), rows, -1)
        batch_results.append(
            (query_rows, examples.toxic_shares(neighbour_rows, similarities))
        )
    return [np.concatenate(column) for column in zip(*batch_results)]


def _fit_platt_scaling(
    vote_shares: np.ndarray, labels: np.ndarray, class_counts: dict[int, int]
) -> list[float]:
    """Fit a logistic regression on smoothed labels (Platt, 1999) using damped Newton steps."""
    if not len(labels):
        return [-np.inf, 0.0]
    n_sampled = np.bincount(labels, minlength=2)
    weights = (
        np.array([class_counts.get(label, 0) for label in (0, 1)])[labels]
        / n_sampled[labels]
    )
    targets = np.array([1 / (n_sampled[0] + 2), 1 - 1 / (n_sampled[1] + 2)])[labels]
    features = np.stack([np.ones(len(vote_shares)), vote_shares])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(coefficients @ features)
        hessian = (
            features * weights * probabilities * (1 - probabilities)
        ) @ features.T
        step = (
            np.linalg.pinv(hessian) @ features @ (weights * (probabilities - targets))
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients.tolist()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

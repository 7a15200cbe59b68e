"""Train models on labelled incidents."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.concurrency import run_concurrently
from tocsin.model.classifier import Model, ModelError
from tocsin.model.features import (
    SLOTS,
    Scaler,
    assemble_features,
    fit_scaler_per_model,
    numeric_features,
)
from tocsin.model.loss import Objective, Standardisation
from tocsin.model.solvers import solve_by_lbfgs, solve_by_newton
from tocsin.model.vocabulary import (
    MODEL_NO,
    MODEL_NOS,
    Vocabulary,
    code_column,
    encode_categories,
    fit_vocabulary,
)
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.schema import FEATURES, TARGET

SOLVERS = {"newton": solve_by_newton, "l-bfgs": solve_by_lbfgs}

# Below this row count, a task's startup overhead exceeds its processing time.
_MIN_ROWS_PER_TASK = 10_000
# Above this many rows per core, the input partitioning already keeps every core busy.
_MAX_ROWS_TO_REBALANCE = 2_000_000


@dataclass(frozen=True)
class TrainingOptions:
    """Training hyperparameters. The defaults give unregularised maximum likelihood.

    ``penalty`` is the L2 regularisation strength for the coefficients. ``balanced`` weights each
    row by its inverse class frequency. ``solver`` is a key of ``SOLVERS``.
    """

    penalty: float = 0.0
    balanced: bool = False
    max_iterations: int = 100
    tolerance: float = 1e-6
    solver: str = "newton"


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data for one model or a small batch of models.

    Each model's vocabularies and scaler are fitted only on its own rows. ``class_counts`` lists
    each model's labels in index order.
    """

    matrix: DataFrame
    vocabulary: Vocabulary
    vocabularies: Mapping[int, Vocabulary]
    scalers: Mapping[int, Scaler]
    class_counts: Mapping[int, Mapping[str, int]]

    @classmethod
    def prepare(cls, df: DataFrame) -> "TrainingSet":
        """Encode each labelled row for the models in its ``model_nos`` (model 0 by default)."""
        df = _select_training_rows(df)
        vocabulary = fit_vocabulary(df, per_model=True)
        actions = (
            vocabulary.per_model,
            partial(fit_scaler_per_model, df, vocabulary),
            partial(class_counts_per_model, vocabulary),
        )
        vocabularies, scalers, class_counts = run_concurrently(df.sparkSession, actions)
        matrix = _training_matrix(df, vocabulary, class_counts)
        return cls(matrix, vocabulary, vocabularies, scalers, class_counts)

    def restricted_to(self, df: DataFrame) -> "TrainingSet":
        """Return a training set for the subset ``df``, reusing the vocabularies and scalers."""
        df = _select_training_rows(df)
        class_counts = {
            model_no: dict.fromkeys(labels, 0)
            for model_no, labels in self.class_counts.items()
        }
        for model_nos, label, n in df.groupBy(MODEL_NOS, TARGET).count().collect():
            for model_no in model_nos:
                class_counts[model_no][label] += n
        if not all(any(counts.values()) for counts in class_counts.values()):
            raise ModelError("There are no labelled rows to learn from")
        matrix = _training_matrix(df, self.vocabulary, class_counts)
        return replace(self, matrix=matrix, class_counts=class_counts)

    def n_rows(self, model_no: int) -> int:
        """Return the number of training rows for a model."""
        return sum(self.class_counts[model_no].values())

    def fit(
        self, options: TrainingOptions = TrainingOptions(), start: Model | None = None
    ) -> dict[int, Model]:
        """Fit every model. A warm ``start`` fitted on similar data saves most of the passes."""
        return self.fit_penalties([options.penalty], options, start)[0]

    def fit_penalties(
        self,
        penalties: Sequence[float],
        options: TrainingOptions = TrainingOptions(),
        start: Model | None = None,
    ) -> list[dict[int, Model]]:
        """Fit every model once per penalty, sharing passes over the data."""
        objectives = [
            self._objective(model_no, penalty, options.balanced, start)
            for penalty in penalties
            for model_no in self.class_counts
        ]
        solve = SOLVERS[options.solver]
        solutions = iter(
            solve(self.matrix, objectives, options.max_iterations, options.tolerance)
        )
        return [
            {
                model_no: self._model(model_no, next(solutions))
                for model_no in self.class_counts
            }
            for _ in penalties
        ]

    def _objective(
        self, model_no: int, penalty: float, balanced: bool, start: Model | None
    ) -> Objective:
        scaler = self.scalers[model_no]
        class_counts = self.class_counts[model_no]
        counts = np.array(list(class_counts.values()), dtype=float)
        factors = np.array(
            [1 / std_dev if std_dev else 0.0 for std_dev in scaler.std_devs]
        )
        class_weights = (
            counts.mean() / np.maximum(counts, 1) if balanced else np.ones_like(counts)
        )
        return Objective(
            model_no=model_no,
            standardisation=Standardisation(
                np.where(factors > 0, scaler.means, 0.0), factors
            ),
            class_counts=counts,
            class_weights=class_weights,
            penalty=penalty,
            start=start and _standardised_weights(start, list(class_counts), scaler),
        )

    def _model(self, model_no: int, weights: np.ndarray) -> Model:
        return Model(
            vocabulary=self.vocabularies[model_no],
            std_devs=self.scalers[model_no].std_devs,
            classes=list(self.class_counts[model_no]),
            intercepts=weights[:, 0].tolist(),
            coefficients=weights[:, 1:].tolist(),
        )


def fit_classifier(
    df: DataFrame,
    options: TrainingOptions = TrainingOptions(),
    start: Model | None = None,
) -> Model:
    """Fit the vocabularies, scaler and logistic regression on raw labelled data."""
    return TrainingSet.prepare(df.drop(MODEL_NOS)).fit(options, start)[0]


def _select_training_rows(df: DataFrame) -> DataFrame:
    model_nos_expr = (
        MODEL_NOS if MODEL_NOS in df.columns else f"array(0) AS {MODEL_NOS}"
    )
    return drop_unlabeled(df).selectExpr(
        model_nos_expr, f"string({TARGET}) AS {TARGET}", *FEATURES
    )


def _standardised_weights(
    model: Model, classes: Sequence[str], scaler: Scaler
) -> np.ndarray:
    """Return weights for standardised features. Unseen classes copy the model's rarest class."""
    class_to_weights = dict(zip(model.classes, model.unscaled_weights()))
    weights = np.array(
        [
            class_to_weights.get(label, class_to_weights[model.classes[-1]])
            for label in classes
        ]
    )
    weights[:, 0] += weights[:, 1:] @ scaler.means
    weights[:, 1:] *= scaler.std_devs
    return weights


def _training_matrix(
    df: DataFrame, vocabulary: Vocabulary, class_counts: Mapping[int, Mapping[str, int]]
) -> DataFrame:
    """Build the encoded ``label`` and features per row and model, partitioned across the cores.

    Numeric features are parsed once, before each row is exploded by model.
    """
    parsed_df = df.withColumns(
        {name: F.expr(sql) for name, sql in zip(FEATURES, numeric_features())}
    )
    exploded_df = parsed_df.withColumn(MODEL_NO, F.explode(MODEL_NOS))
    encoded_df = encode_categories(
        assemble_features(exploded_df, vocabulary), vocabulary, [TARGET]
    )
    matrix = encoded_df.selectExpr(MODEL_NO, f"{code_column(TARGET)} AS label", *SLOTS)
    n_rows = sum(sum(counts.values()) for counts in class_counts.values())
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows > n_cores * _MAX_ROWS_TO_REBALANCE:
        return matrix
    return matrix.repartition(min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))


def class_counts_per_model(vocabulary: Vocabulary) -> dict[int, dict[str, int]]:
    """Return the row count per class, in index order, for each model in a fitted vocabulary."""
    if not vocabulary.size(TARGET):
        raise ModelError("There are no labelled rows to learn from")
    classes_df = vocabulary.entries.filter(F.col("feature") == TARGET)
    class_rows = classes_df.select(
        *vocabulary.scope or [F.lit(0)], "code", "label", "n"
    ).collect()
    counts = defaultdict(dict)
    for model_no, _, label, n in sorted(class_rows):
        counts[model_no][label] = n
    return dict(counts)

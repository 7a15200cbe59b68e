"""The fitted classifier and its scoring functions.

Weights are compiled into column expressions, so scoring is a scan with a few lookups. It needs no
shuffle or Python UDF and works the same on batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import isolate_codegen, with_pushdown_barrier
from tocsin.functions.loops import (
    for_each_index,
    for_each_row,
    sum_over_indices,
    with_loop_invariant,
)
from tocsin.functions.sql_text import double
from tocsin.model.features import SLOTS, assemble_features
from tocsin.model.vocabulary import Vocabulary
from tocsin.schema import FEATURES, MEASURES
from tocsin.sources.records import local_table

MARGINS = "margins"
PROBABILITIES = "probabilities"
PREDICTION = "prediction"
PREDICTED = "predicted_label"
CONFIDENCE = "confidence"

# Cap on each measure's contribution to a margin, so margins and their differences stay finite.
_MAX_MARGIN_TERM = 1e300
# Probabilities below this threshold are reported as 0.
_NEGLIGIBLE_PROBABILITY = 1e-100


class ModelError(ValueError):
    """Raised when a model cannot be trained on the given data or loaded from the given path."""


@dataclass(frozen=True)
class Model:
    """A fitted multinomial logistic regression with its vocabulary and standard deviations.

    ``classes``, ``intercepts`` and ``coefficients`` are ordered by class index. The coefficients
    apply to the scaled features, in slot order.
    """

    vocabulary: Vocabulary
    std_devs: Sequence[float]
    classes: Sequence[str]
    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]

    def unscaled_coefficients(self) -> list[list[float]]:
        """Return the coefficients adjusted for use on unscaled features."""
        return [
            [
                weight / std_dev if std_dev else 0.0
                for weight, std_dev in zip(row, self.std_devs)
            ]
            for row in self.coefficients
        ]

    def unscaled_weights(self) -> list[list[float]]:
        """Return the intercept followed by the unscaled coefficients for each class."""
        return [
            [bias, *coefs]
            for bias, coefs in zip(self.intercepts, self.unscaled_coefficients())
        ]


def weight_table(model: Model) -> DataFrame:
    """Return the weights in long format: ``class_index``, ``label``, ``term`` and ``weight``."""
    rows = (
        (index, label, term, weight)
        for index, label in enumerate(model.classes)
        for term, weight in zip(
            ("intercept", *FEATURES),
            (model.intercepts[index], *model.coefficients[index]),
        )
    )
    schema = "class_index int, label string, term string, weight double"
    return local_table(model.vocabulary.entries.sparkSession, rows, schema)


def score(df: DataFrame, model: Model) -> DataFrame:
    """Assemble features from raw rows and score them with :func:`score_features`."""
    return score_features(assemble_features(df, model.vocabulary), model)


def score_features(features_df: DataFrame, model: Model) -> DataFrame:
    """Add the prediction columns and the ``margins`` and ``probabilities`` arrays, by class index.

    ``prediction`` is the class with the largest margin, with ties going to the lowest index.
    ``predicted_label`` is its name and ``confidence`` its probability. Spark prunes unused columns.
    """
    n_classes = len(model.classes)

    # Subtract the largest margin so the exponential cannot overflow.
    def exp_sql(index: str) -> str:
        return f"exp(get({MARGINS}, {index}) - _largest)"

    df = _with_margins(features_df, model)
    df = with_loop_invariant(df, "_largest", f"array_max({MARGINS})", n_classes)
    df = with_loop_invariant(
        df, "_total", sum_over_indices(n_classes, exp_sql), n_classes
    )
    return (
        df.withColumn(PREDICTION, array_argmax(MARGINS))
        .withColumns(
            {
                PREDICTED: decode_prediction(model.classes),
                CONFIDENCE: F.expr("1 / _total"),
                PROBABILITIES: F.expr(
                    for_each_index(n_classes, lambda i: f"{exp_sql(i)} / _total")
                ),
            }
        )
        .drop("_largest", "_total")
    )


def array_argmax(array_col: str) -> Column:
    """Return the zero-based index of the first maximum in an array column."""
    return F.expr(f"int(array_position({array_col}, array_max({array_col})) - 1)")


def decode_prediction(
    classes: Sequence[str], index_col: Column | str = PREDICTION
) -> Column:
    """Map a column of class indices to class labels."""
    return F.get(F.lit(list(classes)), index_col)


def class_probability(class_index: int) -> Column:
    """Return the predicted probability of one class, or 0 if it is negligible."""
    return _zero_if_negligible(f"get({PROBABILITIES}, {class_index})")


def reported_probabilities() -> Column:
    """Return the array of class probabilities with negligible values set to 0."""
    return F.expr(
        f"transform({PROBABILITIES}, p -> IF(p < {double(_NEGLIGIBLE_PROBABILITY)}, 0D, p))"
    )


def explode_class_scores(
    scored_df: DataFrame, model: Model, *passthrough_cols: str
) -> DataFrame:
    """Explode each row by class into ``class_index``, ``label``, ``margin`` and ``probability``.

    ``rank`` orders a row's classes by descending margin. It is computed from the row's own margins
    array, so no window function is needed.
    """

    def outranks_sql(other_index: str) -> str:
        other = f"get({MARGINS}, {other_index})"
        return (
            f"int(IF({other_index} < class_index, {other} >= margin, {other} > margin))"
        )

    probability = f"exp(margin - array_max({MARGINS})) * {CONFIDENCE}"
    return scored_df.selectExpr(
        "*", f"posexplode({MARGINS}) AS (class_index, margin)"
    ).select(
        *passthrough_cols,
        "class_index",
        decode_prediction(model.classes, "class_index").alias("label"),
        "margin",
        _zero_if_negligible(probability).alias("probability"),
        F.expr(
            f"1 + int({sum_over_indices(len(model.classes), outranks_sql)}) AS rank"
        ),
    )


def _zero_if_negligible(probability: str) -> Column:
    return F.expr(
        f"IF({probability} < {double(_NEGLIGIBLE_PROBABILITY)}, 0D, {probability})"
    )


def _with_margins(features_df: DataFrame, model: Model) -> DataFrame:
    """Add ``margins``, scaling a row's measures by a common factor if a margin would overflow.

    Scaling preserves the class ranking, and the predicted class has probability 1 at either scale.
    """
    max_coefs = (max(map(abs, coefs)) for coefs in zip(*model.unscaled_coefficients()))
    measures = {
        slot: w for name, slot, w in zip(FEATURES, SLOTS, max_coefs) if name in MEASURES
    }
    ratios = ", ".join(
        f"{slot} * {double(w / _MAX_MARGIN_TERM)}" for slot, w in measures.items()
    )
    divisor = isolate_codegen(f"greatest(1D, {ratios})")

    def margin_sql(weights: Sequence[str]) -> str:
        values = (f"({slot} * _shrink)" if slot in measures else slot for slot in SLOTS)
        return " + ".join(
            [weights[0], *(f"{w} * {x}" for w, x in zip(weights[1:], values))]
        )

    with_scale_df = features_df.selectExpr("*", f"1 / {divisor} AS _shrink")
    margins = for_each_row(model.unscaled_weights(), margin_sql)
    return with_pushdown_barrier(with_scale_df, MARGINS, margins).drop("_shrink")

"""Scoring with multiple classifiers at once, such as one per region, fold or year."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import with_pushdown_barrier
from tocsin.functions.loops import for_each_index
from tocsin.functions.sql_text import balanced_sum_sql
from tocsin.model.classifier import MARGINS, PREDICTED, Model, array_argmax
from tocsin.model.features import SLOTS, assemble_features
from tocsin.model.vocabulary import MODEL_NO, Vocabulary
from tocsin.operators.lookup import lookup
from tocsin.schema import TARGET
from tocsin.sources.records import local_table
from tocsin.sources.scratch import Measured, checkpoint_with_stats

# Terms multiplied by each class's weights: a constant for the intercept, then the features.
_TERMS = ("1D", *SLOTS)


@dataclass(frozen=True)
class ModelFamily:
    """A set of models stored as one vocabulary table and one weights table.

    ``weights`` has one row per ``model_no``. ``_classes`` holds up to ``n_classes`` labels, and
    ``_weights`` holds each class's intercept and unscaled coefficients, flattened in class order.
    """

    vocabulary: Vocabulary
    weights: Measured
    n_classes: int

    @classmethod
    def of(cls, vocabulary: Vocabulary, models: Mapping[int, Model]) -> "ModelFamily":
        """Build a family from in-memory models."""
        rows = [
            (
                model_no,
                model.classes,
                [weight for row in model.unscaled_weights() for weight in row],
            )
            for model_no, model in models.items()
        ]
        schema = f"{MODEL_NO} int, _classes array<string>, _weights array<double>"
        weights_df = local_table(vocabulary.entries.sparkSession, rows, schema)
        n_bytes = (
            8 * sum(len(weights) for *_, weights in rows) + vocabulary.n_bytes[TARGET]
        )
        n_classes = max(len(model.classes) for model in models.values())
        return cls(vocabulary, Measured(weights_df, len(rows), n_bytes), n_classes)

    @classmethod
    def of_tables(
        cls, labels: DataFrame, scales: DataFrame, weights: DataFrame
    ) -> "ModelFamily":
        """Build a family from three tables keyed by ``model_no``, without collecting any model."""
        std_devs = F.expr(
            "sort_array(collect_list(struct(slot, std_dev))).std_dev AS std_devs"
        )
        names_df = labels.filter(F.col("feature") == TARGET).withColumnRenamed(
            "code", "class_index"
        )
        unscaled = "zip_with(coefficients, std_devs, (weight, sd) -> IF(sd = 0, 0D, weight / sd))"
        class_struct = (
            f"struct(class_index, label, concat(array(intercept), {unscaled}) AS terms)"
        )
        table = checkpoint_with_stats(
            weights.join(names_df, [MODEL_NO, "class_index"])
            .join(scales.groupBy(MODEL_NO).agg(std_devs), MODEL_NO)
            .groupBy(MODEL_NO)
            .agg(F.expr(f"sort_array(collect_list({class_struct})) AS classes"))
            .selectExpr(
                MODEL_NO,
                "classes.label AS _classes",
                "flatten(classes.terms) AS _weights",
            )
        )
        (n_classes,) = table.rows.agg(F.max(F.size("_classes"))).first()
        return cls(Vocabulary.of(labels), table, n_classes)


def predict_with_family(df: DataFrame, family: ModelFamily) -> DataFrame:
    """Add ``predicted_label``, using the model identified by each row's ``model_no``.

    This takes one scan and a plan of bounded size, regardless of the number of models and classes.
    """
    return predict_features(assemble_features(df, family.vocabulary), family).drop(
        *SLOTS
    )


def predict_features(features_df: DataFrame, family: ModelFamily) -> DataFrame:
    """Like :func:`predict_with_family`, for rows whose features are already assembled."""

    # Models with fewer than n_classes classes get null for the extra margins, which argmax ignores.
    def margin_sql(index: str) -> str:
        offset = f"{index} * {len(_TERMS)}"
        return balanced_sum_sql(
            [f"get(_weights, {offset} + {i}) * {x}" for i, x in enumerate(_TERMS)]
        )

    joined_df = lookup(features_df, family.weights, [MODEL_NO])
    return (
        with_pushdown_barrier(
            joined_df, MARGINS, for_each_index(family.n_classes, margin_sql)
        )
        .withColumn(PREDICTED, F.get("_classes", array_argmax(MARGINS)))
        .drop("_classes", "_weights", MARGINS)
    )

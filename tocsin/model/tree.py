"""Decision tree classifier that treats categorical features as unordered.

Logistic regression treats a category's index as a magnitude, although it is only a frequency rank.
The tree instead target-encodes each value as a *profile*: how its class distribution differs from
the overall one. Values with similar distributions get similar encodings, regardless of cardinality.

A profile has one smoothed proportion per bit of the class index: the fraction of rows whose class
has that bit set. This distinguishes any number of classes using only a few dimensions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.sql_text import double
from tocsin.model.classifier import PREDICTED, PREDICTION, decode_prediction
from tocsin.model.features import numeric_features
from tocsin.model.storage import LABELS, current_folder, read_model_table
from tocsin.model.training import class_counts_per_model
from tocsin.model.vocabulary import (
    Vocabulary,
    code_column,
    encode_categories,
    fit_vocabulary,
    label_counts,
)
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.operators.lookup import lookup
from tocsin.schema import CATEGORIES, FEATURES, TARGET, UNKNOWN
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import Measured, checkpoint_with_stats, materialise
from tocsin.sources.store import VersionedFolder
from tocsin.sources.tables import table_location

TREE = "tree"
_PROFILES = "value_profiles"
_VECTOR_COLUMN = "_vector"
_LABEL_COLUMN = code_column(TARGET)
# Pseudocount that shrinks each value's profile towards the overall class distribution.
_SMOOTHING = 20


@dataclass(frozen=True)
class TreeOptions:
    """Decision tree hyperparameters.

    Values with fewer than ``min_value_rows`` rows are treated as unseen. ``min_leaf_rows`` is the
    minimum leaf size. It defaults to ``sqrt(n_rows) / 3``, so more data gives both more reliable
    leaves and finer splits.
    """

    min_value_rows: int = 20
    min_leaf_rows: int | None = None
    max_depth: int = 12


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree with its class names and the ``profile`` of each ``feature`` and ``label``."""

    profiles: Measured
    labels: Vocabulary
    classes: Sequence[str]
    tree: DecisionTreeClassificationModel


def fit_tree(df: DataFrame, options: TreeOptions = TreeOptions()) -> TreeModel:
    """Fit a decision tree on raw labelled data, using one pass per tree level."""
    df = drop_unlabeled(df).select(TARGET, *FEATURES)
    target_vocabulary = fit_vocabulary(df, [TARGET])
    (class_counts,) = class_counts_per_model(target_vocabulary).values()
    df = encode_categories(df, target_vocabulary, [TARGET])
    profiles = _fit_value_profiles(df, class_counts, options.min_value_rows)
    n_rows = sum(class_counts.values())
    estimator = DecisionTreeClassifier(
        featuresCol=_VECTOR_COLUMN,
        labelCol=_LABEL_COLUMN,
        predictionCol=PREDICTION,
        rawPredictionCol="",
        probabilityCol="",
        impurity="entropy",
        maxDepth=options.max_depth,
        minInstancesPerNode=options.min_leaf_rows or math.ceil(math.sqrt(n_rows) / 3),
        seed=0,
    )
    train_df = materialise(
        _with_feature_vector(df, profiles, len(class_counts)).select(
            _LABEL_COLUMN, _VECTOR_COLUMN
        )
    )
    return TreeModel(
        profiles, target_vocabulary, list(class_counts), estimator.fit(train_df)
    )


def predict_with_tree(df: DataFrame, model: TreeModel) -> DataFrame:
    """Score raw rows, adding a ``predicted_label`` column."""
    return (
        model.tree.transform(
            _with_feature_vector(df, model.profiles, len(model.classes))
        )
        .withColumn(PREDICTION, F.col(PREDICTION).cast("int"))
        .withColumn(PREDICTED, decode_prediction(model.classes))
        .drop(_VECTOR_COLUMN, PREDICTION)
    )


def save_tree(model: TreeModel, location: str) -> None:
    """Atomically publish the tree, its profiles and its classes, replacing any previous model."""
    with VersionedFolder(
        model.labels.entries.sparkSession, location
    ).new_version() as folder:
        model.labels.entries.write.parquet(table_location(folder, LABELS))
        model.profiles.rows.write.parquet(table_location(folder, _PROFILES))
        model.tree.save(join_path(folder, TREE))


def load_tree(spark: SparkSession, location: str) -> TreeModel:
    """Load a tree model saved by :func:`save_tree`."""
    folder = current_folder(spark, location)
    target_vocabulary = Vocabulary.of(read_model_table(spark, folder, LABELS))
    (class_counts,) = class_counts_per_model(target_vocabulary).values()
    profiles = Measured.of(read_model_table(spark, folder, _PROFILES))
    tree = DecisionTreeClassificationModel.load(join_path(folder, TREE))
    return TreeModel(profiles, target_vocabulary, list(class_counts), tree)


def _bits(n_classes: int) -> range:
    return range(max(1, (n_classes - 1).bit_length()))


def _fit_value_profiles(
    df: DataFrame, class_counts: Mapping[str, int], min_rows: int
) -> Measured:
    counts = list(class_counts.values())

    def build_deviation_expr(bit: int) -> str:
        prior = sum(n for index, n in enumerate(counts) if index >> bit & 1) / sum(
            counts
        )
        return f"sum(n * (getbit({_LABEL_COLUMN}, {bit}) - {double(prior)})) / (sum(n) + {_SMOOTHING})"

    profile_expr = (
        f"array({', '.join(map(build_deviation_expr, _bits(len(counts))))}) AS profile"
    )
    grouped = label_counts(df, CATEGORIES, [_LABEL_COLUMN]).groupBy("feature", "label")
    return checkpoint_with_stats(
        grouped.agg(F.expr("sum(n) AS n"), F.expr(profile_expr)).filter(
            f"n >= {min_rows}"
        )
    )


def _with_feature_vector(
    df: DataFrame, profiles: Measured, n_classes: int
) -> DataFrame:
    """Add a vector of numeric features and profiles. Rare or unseen values get 0 (the prior)."""
    feature_exprs = numeric_features()
    for name in CATEGORIES:
        feature_profiles_df = profiles.rows.filter(F.col("feature") == name)
        df = lookup(
            df.withColumn("_value", F.expr(f"nvl(string({name}), '{UNKNOWN}')")),
            feature_profiles_df.selectExpr("label AS _value", f"profile AS _{name}"),
            ["_value"],
            max_bytes=profiles.n_bytes,
        )
        feature_exprs += [f"nvl(_{name}[{bit}], 0D)" for bit in _bits(n_classes)]
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return df.withColumn(_VECTOR_COLUMN, vector).drop(
        "_value", *(f"_{name}" for name in CATEGORIES)
    )

"""Queries for feature engineering and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.model import drift, features, vocabulary
from tocsin.model.storage import (
    LABELS,
    SCALES,
    current_folder,
    load_vocabulary,
    read_model_table,
    save_scaler,
    save_vocabulary,
)
from tocsin.model.vocabulary import code_column
from tocsin.plans.preparation import drop_unlabeled
from tocsin.schema import CATEGORIES, DATE_FIELDS, INCIDENT_ID, MEASURES, TARGET
from tocsin.sources.scratch import scratch_location
from tocsin.sources.tables import read_table

_CODES = tuple(map(code_column, CATEGORIES))
_SLOT_HEADINGS = dict(zip(features.SLOTS, DATE_FIELDS + MEASURES + _CODES))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload frequency-ranked codes for the seven categorical columns and the label."""
    vocab = vocabulary.fit_vocabulary(drop_unlabeled(spark, data_dir))
    output_path = scratch_location(spark, "vocabulary")
    save_vocabulary(vocab, output_path)
    return read_model_table(spark, current_folder(spark, output_path), LABELS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical columns and label of each labelled training incident."""
    labelled_df = drop_unlabeled(spark, data_dir)
    encoded_df = vocabulary.encode_categories(
        labelled_df, vocabulary.fit_vocabulary(labelled_df)
    )
    return encoded_df.select(
        INCIDENT_ID, *_CODES, F.col(code_column(TARGET)).alias("label")
    )


def encode_with_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode current incidents with the training vocabulary and count unseen values per row."""
    vocab = vocabulary.fit_vocabulary(drop_unlabeled(spark, data_dir), CATEGORIES)
    encoded_df = vocabulary.encode_with_unseen(
        read_table(spark, data_dir, "incidents"), vocab
    )
    return encoded_df.select(
        INCIDENT_ID, *_CODES, vocabulary.count_unseen(vocab).alias("n_unseen")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each incident's 16 unscaled features using the saved model's vocabulary."""
    incidents_df = read_table(spark, data_dir, "incidents")
    features_df = features.assemble_features(
        incidents_df, load_vocabulary(spark, data_dir)
    )
    return features_df.select(INCIDENT_ID, *features.SLOTS).withColumnsRenamed(
        _SLOT_HEADINGS
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and reload each feature's mean and standard deviation in the training data."""
    labelled_df = drop_unlabeled(spark, data_dir)
    vocab = vocabulary.fit_vocabulary(labelled_df, CATEGORIES)
    output_path = scratch_location(spark, "scaler")
    save_scaler(spark, features.fit_scaler(labelled_df, vocab), output_path)
    return read_model_table(spark, current_folder(spark, output_path), SCALES)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix of encoded labels and features scaled to unit standard deviation."""
    labelled_df = drop_unlabeled(spark, data_dir)
    vocab = vocabulary.fit_vocabulary(labelled_df)
    scaler = features.fit_scaler(labelled_df, vocab)
    scaled_df = features.scale_features(
        features.assemble_features(labelled_df, vocab), scaler.std_devs
    )
    return (
        vocabulary.encode_categories(scaled_df, vocab, [TARGET])
        .select(INCIDENT_ID, F.col(code_column(TARGET)).alias("label"), *features.SLOTS)
        .withColumnsRenamed(_SLOT_HEADINGS)
    )


def unseen_value_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's out-of-vocabulary rate per categorical column on current incidents."""
    return drift.unseen_value_rates(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "model_labels"),
    )


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vocabulary codes retraining would add, remove or reassign."""
    vocab = vocabulary.fit_vocabulary(drop_unlabeled(spark, data_dir))
    return drift.vocabulary_changes(
        read_table(spark, data_dir, "model_labels"), vocab.entries
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training data and current incidents."""
    current_df = read_table(spark, data_dir, "incidents")
    return drift.feature_drift(drop_unlabeled(spark, data_dir), current_df)

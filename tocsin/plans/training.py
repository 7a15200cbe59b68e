"""Queries that train, compare and save models."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs import selection, training
from tocsin.jobs.scoring import batch_predict
from tocsin.model import storage
from tocsin.model import training as fitting
from tocsin.model.classifier import CONFIDENCE, PREDICTED, PREDICTION, weight_table
from tocsin.model.evaluation import ACTUAL
from tocsin.model.features import SLOTS, scale_features
from tocsin.model.vocabulary import code_column, encode_categories
from tocsin.operators.cleaning import fill_unknown
from tocsin.operators.splitting import SPLIT
from tocsin.schema import FEATURES, INCIDENT_ID, TARGET
from tocsin.sources.scratch import scratch_location
from tocsin.sources.tables import read_table

_log = logging.getLogger(__name__)


def _read_training_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_incidents")


def _actual_label() -> Column:
    return F.col(TARGET).alias(ACTUAL)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier; return every prediction and the held-out accuracy."""
    run = training.train(
        spark,
        _read_training_incidents(spark, data_dir),
        scratch_location(spark, "model"),
    )
    _log.info(run.summary())
    test_accuracy = F.lit(run.test_accuracy).cast("double").alias("test_accuracy")
    return run.predictions.select(
        INCIDENT_ID, SPLIT, _actual_label(), PREDICTED, test_accuracy
    )


def train_and_export_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with encoding and scaling fit on all rows; export, reload and apply MLlib stages."""
    model_path, stages_path = (
        scratch_location(spark, name) for name in ("model", "stages")
    )
    run = training.train(
        spark,
        _read_training_incidents(spark, data_dir),
        model_path,
        fit_on="all",
        stages=stages_path,
    )
    _log.info(run.summary())
    scaled_df = scale_features(run.predictions, run.classifier.std_devs)
    return encode_categories(scaled_df, run.classifier.vocabulary, [TARGET]).select(
        INCIDENT_ID,
        SPLIT,
        F.col(code_column(TARGET)).alias("label"),
        F.array(*SLOTS).alias("scaled_features"),
        PREDICTION,
        F.lit(run.test_accuracy).cast("double").alias("test_accuracy"),
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical data, then score the current incidents using only the saved model."""
    model_path = scratch_location(spark, "model")
    training.train(spark, _read_training_incidents(spark, data_dir), model_path)
    incidents_df = read_table(spark, data_dir, "incidents").select(
        INCIDENT_ID, TARGET, *FEATURES
    )
    scored_df = batch_predict(
        spark, incidents_df, model_path, scratch_location(spark, "scored")
    )
    return scored_df.select(INCIDENT_ID, _actual_label(), PREDICTED, CONFIDENCE)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled training incidents, save the model and return its weights."""
    model = fitting.fit_classifier(_read_training_incidents(spark, data_dir))
    storage.save_model(model, scratch_location(spark, "model"))
    return weight_table(model)


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights so that rare attack types are also predicted."""
    run = training.train(
        spark,
        _read_training_incidents(spark, data_dir),
        scratch_location(spark, "model"),
        options=fitting.TrainingOptions(balanced=True),
    )
    return run.predictions.select(INCIDENT_ID, SPLIT, _actual_label(), PREDICTED)


def train_unordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree, which treats category codes as unordered rather than numeric."""
    run = training.train_tree(
        spark,
        _read_training_incidents(spark, data_dir),
        scratch_location(spark, "model"),
    )
    return run.predictions.select(INCIDENT_ID, SPLIT, _actual_label(), PREDICTED)


def train_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier per region, with a shared fallback for regions with too little data."""
    model_path = scratch_location(spark, "model")
    run = training.train_per_region(
        spark, _read_training_incidents(spark, data_dir), model_path
    )
    return fill_unknown(run.predictions, ["region_txt"]).select(
        INCIDENT_ID, "region_txt", SPLIT, "own_model", _actual_label(), PREDICTED
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validation accuracy for three penalties; refit and save the best."""
    model_path = scratch_location(spark, "model")
    return selection.cross_validate_penalty(
        spark, _read_training_incidents(spark, data_dir), model_path
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the five latest years with a model trained on the preceding years."""
    backtest_df = selection.backtest_by_year(
        spark, _read_training_incidents(spark, data_dir)
    )
    return backtest_df.select(
        INCIDENT_ID, "iyear", "n_train", _actual_label(), PREDICTED
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on current incidents, publish the better model and return predictions from both."""
    incidents_df = read_table(spark, data_dir, "incidents")
    output_path = scratch_location(spark, "model")
    comparison = selection.retrain_and_promote(
        spark, incidents_df, data_dir, output_path
    )
    promoted = F.lit(comparison.promoted).alias("promoted")
    return comparison.predictions.select(
        INCIDENT_ID, SPLIT, _actual_label(), "saved_label", "candidate_label", promoted
    )

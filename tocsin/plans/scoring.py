"""Queries that apply the saved model and evaluate its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs import scoring
from tocsin.model import classifier, evaluation, explanation
from tocsin.model.classifier import CONFIDENCE, PREDICTED, PREDICTION, Model
from tocsin.model.evaluation import ACTUAL
from tocsin.model.features import SLOTS, assemble_features
from tocsin.model.storage import load_model
from tocsin.operators.cleaning import drop_unlabeled, fill_unknown
from tocsin.schema import INCIDENT_ID, REQUEST_ID, TARGET, TOTAL_CASUALTIES, UNKNOWN
from tocsin.sources.scratch import scratch_location
from tocsin.sources.tables import read_table


def _score_incidents(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    incidents_df = read_table(spark, data_dir, "incidents")
    return classifier.score(incidents_df, model or load_model(spark, data_dir))


def _score_labelled_incidents(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    return drop_unlabeled(_score_incidents(spark, data_dir, model))


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's predicted class with its margin and probability."""
    margin = F.array_max(classifier.MARGINS).alias("margin")
    return _score_incidents(spark, data_dir).select(
        INCIDENT_ID, PREDICTION, margin, CONFIDENCE
    )


def decode_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's predicted class index and label."""
    return _score_incidents(spark, data_dir).select(INCIDENT_ID, PREDICTION, PREDICTED)


def class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's probability of class 1, the second most frequent attack type."""
    probability = classifier.class_probability(1).alias("probability")
    return _score_incidents(spark, data_dir).select(INCIDENT_ID, probability)


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and rank of every class for each distinct incident."""
    model = load_model(spark, data_dir)
    features_df = assemble_features(
        read_table(spark, data_dir, "incidents"), model.vocabulary
    )
    distinct_df = features_df.select(INCIDENT_ID, *SLOTS).distinct()
    return classifier.explode_class_scores(
        classifier.score_features(distinct_df, model), model, INCIDENT_ID
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all incidents, save the results and return the actual and predicted attack types."""
    incidents_df = read_table(spark, data_dir, "incidents")
    scored_df = scoring.batch_predict(
        spark, incidents_df, data_dir, scratch_location(spark, "scored")
    )
    actual_label = F.col(TARGET).alias(ACTUAL)
    return scored_df.select(
        INCIDENT_ID, actual_label, PREDICTION, PREDICTED, CONFIDENCE
    )


def predict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each submitted request, or null if the request is invalid."""
    predictions_df = scoring.predict_records(
        spark, read_table(spark, data_dir, "form_requests"), data_dir
    )
    return predictions_df.select(REQUEST_ID, "valid", PREDICTION, PREDICTED, CONFIDENCE)


def predict_record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prediction with its input features and class probabilities."""
    predictions_df = scoring.predict_records(
        spark, read_table(spark, data_dir, "form_requests"), data_dir
    )
    detail_cols = "features", classifier.PROBABILITIES
    return predictions_df.select(
        REQUEST_ID, "valid", *detail_cols, PREDICTION, PREDICTED
    )


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that the saved model classifies correctly."""
    correct_df = evaluation.correct_predictions(_score_incidents(spark, data_dir))
    return correct_df.select(
        INCIDENT_ID, F.col(TARGET).alias(ACTUAL), PREDICTION, CONFIDENCE
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy on labelled incidents."""
    return evaluation.accuracy(_score_labelled_incidents(spark, data_dir))


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's accuracy with the majority-class baseline."""
    model = load_model(spark, data_dir)
    return evaluation.accuracy_against_majority(
        _score_labelled_incidents(spark, data_dir, model), model.classes
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix of actual versus predicted attack types."""
    return evaluation.confusion_matrix(_score_labelled_incidents(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per attack type.

    Overall accuracy can hide poor performance on rare classes.
    """
    return evaluation.class_metrics(_score_labelled_incidents(spark, data_dir))


def accuracy_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by region, by year, by both and overall to find underperforming segments."""
    scored_df = _score_labelled_incidents(spark, data_dir).fillna(
        {"region_txt": UNKNOWN, "iyear": 0}
    )
    return evaluation.accuracy_breakdown(
        scored_df, {"region": "region_txt", "year": "iyear"}
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure confidence calibration and the accuracy at each confidence threshold."""
    return evaluation.confidence_calibration(_score_labelled_incidents(spark, data_dir))


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each attack type."""
    model = load_model(spark, data_dir)
    return evaluation.class_roc_auc(
        _score_labelled_incidents(spark, data_dir, model), model.classes
    )


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-confidence misclassifications per actual attack type."""
    return evaluation.confident_mistakes(_score_labelled_incidents(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how replacing each feature with its mean affects predictions and accuracy."""
    labelled_df = drop_unlabeled(read_table(spark, data_dir, "incidents"))
    return explanation.feature_ablation(labelled_df, load_model(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature that most favours the predicted class over the runner-up per distinct incident."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return explanation.explain_predictions(
        incidents_df, load_model(spark, data_dir), INCIDENT_ID
    )


def estimate_unlabeled_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents by region and attack type, imputing missing labels with predictions."""
    return (
        fill_unknown(_score_incidents(spark, data_dir), ["region_txt"])
        .groupBy("region_txt", F.coalesce(TARGET, PREDICTED).alias("attack_type"))
        .agg(
            F.expr(f"count({TARGET}) AS n_recorded"),
            F.expr(f"count_if({TARGET} IS NULL) AS n_predicted"),
            F.expr(f"sum(feature_nkill + feature_nwound) AS {TOTAL_CASUALTIES}"),
        )
    )

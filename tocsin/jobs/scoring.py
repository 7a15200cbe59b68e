"""Jobs that score incident tables, incoming CSV files and submitted records with a saved model."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs.training import REGIONS, predict_by_region
from tocsin.model.classifier import (
    CONFIDENCE,
    MARGINS,
    PREDICTED,
    PREDICTION,
    PROBABILITIES,
    Model,
    reported_probabilities,
    score,
)
from tocsin.model.evaluation import correct_predictions
from tocsin.model.features import SLOTS
from tocsin.model.storage import current_folder, load_model
from tocsin.model.tree import TREE, load_tree, predict_with_tree
from tocsin.operators.cleaning import project
from tocsin.operators.validation import validate_records
from tocsin.schema import FORM_FIELDS, INCIDENT_ID, REQUEST_SCHEMA, TARGET
from tocsin.sources.csv_files import read_export, write_csv
from tocsin.sources.filesystem import Location, join_path
from tocsin.sources.records import from_records
from tocsin.sources.store import replace_table
from tocsin.sources.tables import Source, read_input, table_location

PREVIEW_ROWS = 20


def batch_predict(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Score every incident, labelled or not, and return the table written to ``output``.

    The table contains all input columns plus those added by :func:`predict`.
    """
    return replace_table(
        predict(read_input(spark, source, input_format), model), output
    )


def predict(incidents: DataFrame, model: str) -> DataFrame:
    """Add ``predicted_label`` using the model saved at ``model``, detecting its type.

    A logistic regression also adds ``prediction``, ``confidence`` and ``probabilities``. Regional
    models add ``own_model``, which flags rows whose region has a dedicated model.
    """
    spark = incidents.sparkSession
    model_dir = current_folder(spark, model)
    if Location(spark, join_path(model_dir, TREE)).exists():
        return predict_with_tree(incidents, load_tree(spark, model_dir))
    if Location(spark, table_location(model_dir, REGIONS)).exists():
        return predict_by_region(incidents, model_dir)
    return score(incidents, load_model(spark, model_dir)).drop(MARGINS, *SLOTS)


def export_correct_predictions(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
    single_file: bool = False,
) -> DataFrame:
    """Score incident files and export the correctly predicted rows as CSV.

    The export contains the input columns plus a scalar column for each feature and each class
    probability. Fails if ``output`` exists. Returns the export as read back from ``output``.
    """
    classifier = load_model(spark, model)
    records = read_input(spark, source, input_format)
    probability_cols = {
        f"probability_{index}": F.get(PROBABILITIES, index)
        for index in range(len(classifier.classes))
    }
    correct = correct_predictions(score(records, classifier))
    export = correct.withColumns(probability_cols).drop(MARGINS, PROBABILITIES)
    write_csv(export, output, single_file=single_file)
    return read_export(spark, output, export.schema)


def preview(export: DataFrame) -> DataFrame:
    """Return the first rows of an export with their features, predictions and true labels."""
    id_cols = [INCIDENT_ID] if INCIDENT_ID in export.columns else []
    prob_cols = [
        name for name in export.columns if re.fullmatch(r"probability_\d+", name)
    ]
    nested = export.withColumns(
        {"features": F.array(*SLOTS), PROBABILITIES: F.array(*prob_cols)}
    )
    preview_cols = [*id_cols, TARGET, PREDICTION, CONFIDENCE, "features", PROBABILITIES]
    return project(nested, preview_cols, limit=PREVIEW_ROWS)


def predict_records(
    spark: SparkSession,
    source: Source | Iterable[Mapping[str, object]],
    model: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Score submitted records, given as a table or as dictionaries, and flag the invalid ones."""
    if not isinstance(source, Source):
        source = from_records(spark, source)
    requests = read_input(spark, source, input_format, schema=REQUEST_SCHEMA)
    return score_requests(requests, load_model(spark, model))


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Replace each request's form fields with its validation errors and prediction columns.

    The prediction columns hold the predicted class, its confidence, the ``probabilities`` of all
    classes and the 16 unscaled input ``features``. They are null for invalid requests.
    """
    output_cols = {name: F.col(name) for name in (PREDICTION, PREDICTED, CONFIDENCE)}
    output_cols |= {
        PROBABILITIES: reported_probabilities(),
        "features": F.array(*SLOTS),
    }
    scored = score(validate_records(requests, parse=True), model)
    masked_cols = {
        name: F.when(F.col("valid"), column) for name, column in output_cols.items()
    }
    return scored.withColumns(masked_cols).drop(*FORM_FIELDS, *SLOTS, MARGINS)

"""Queries that validate, clean, split and export records."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs.publishing import publish_clean_table
from tocsin.operators import cleaning, validation
from tocsin.operators.splitting import SPLIT, with_split
from tocsin.operators.type_inference import infer_column_types
from tocsin.schema import (
    FEATURES,
    INCIDENT_SCHEMA,
    INCIDENT_ID,
    MEASURES,
    REQUEST_ID,
    TARGET,
)
from tocsin.sources.csv_files import read_export, write_csv
from tocsin.sources.scratch import scratch_location
from tocsin.sources.tables import read_table


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training incidents with a non-null attack type."""
    return cleaning.drop_unlabeled(read_table(spark, data_dir, "training_incidents"))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null strings in the labelled training incidents with ``Unknown``."""
    return cleaning.fill_unknown(drop_unlabeled(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the six measures of each labelled training incident to numeric values."""
    return cleaning.coerce_measures(drop_unlabeled(spark, data_dir)).select(
        INCIDENT_ID, *MEASURES
    )


def total_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths, injuries and total casualties for each labelled training incident."""
    measures_df = coerce_measures(spark, data_dir).select(
        INCIDENT_ID, "nkill", "nwound"
    )
    return cleaning.total_casualties(measures_df)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the incident ID, features and attack type, renaming the latter to ``actual_label``."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return cleaning.project(
        incidents_df, [INCIDENT_ID, *FEATURES, TARGET], {TARGET: "actual_label"}
    )


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned training table.

    Cleaning drops unlabelled rows, fills null strings, coerces measures and adds total casualties.
    """
    incidents_df = read_table(spark, data_dir, "training_incidents")
    return publish_clean_table(spark, incidents_df, scratch_location(spark, "clean"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning drops, fills or sets to zero in each training column."""
    return cleaning.cleaning_audit(read_table(spark, data_dir, "training_incidents"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted request and report all of its errors."""
    validated_df = validation.validate_records(
        read_table(spark, data_dir, "form_requests")
    )
    return validated_df.select(REQUEST_ID, "valid", "n_errors", "errors")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training incident to the train or test set using an 80/20 split."""
    return with_split(drop_unlabeled(spark, data_dir)).select(INCIDENT_ID, SPLIT)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file."""
    return infer_column_types(
        read_table(spark, data_dir, "incident_lines"), INCIDENT_SCHEMA.names
    )


def write_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incidents to CSV and read them back."""
    incidents_df = read_table(spark, data_dir, "incidents")
    output_path = scratch_location(spark, "export")
    write_csv(incidents_df, output_path)
    return read_export(spark, output_path, incidents_df.schema)

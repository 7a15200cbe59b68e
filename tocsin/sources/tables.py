"""Readers for job input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.schema import RECEIVED_INCIDENT_SCHEMA, TABLES
from tocsin.sources.csv_files import MALFORMED, read_csv, read_incident_csv
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import materialise
from tocsin.sources.store import read_stored

# A path, or a DataFrame that the caller has already loaded.
Source = str | DataFrame

# "csv" resolves columns by header name and reads large files in parallel. "multiline" allows line
# breaks in quoted fields, but is limited to one task per file. "inferred" infers the schema from
# the data. "deliveries" reads CSV files with exactly the incident columns and drops malformed
# lines.
INPUT_FORMATS = (
    "parquet",
    "csv",
    "csv-multiline",
    "csv-inferred",
    "csv-multiline-inferred",
    "deliveries",
)


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def read_input(
    spark: SparkSession,
    source: Source,
    input_format: str = "parquet",
    *,
    schema: StructType = RECEIVED_INCIDENT_SCHEMA,
    scanned_often: bool = False,
) -> DataFrame:
    """Read a source with all of its columns. ``schema`` sets the column types for CSV input.

    Set ``scanned_often`` in multi-pass jobs to materialise CSV input so it is parsed only once.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"Unknown input format {input_format!r}; use one of {INPUT_FORMATS}"
        )
    if isinstance(source, DataFrame):
        return source
    if input_format == "parquet":
        return read_stored(spark, source)
    multiline = "multiline" in input_format
    if input_format.endswith("inferred"):
        return read_csv(spark, source, multiline=multiline)
    if input_format == "deliveries":
        df = read_incident_csv(spark, source).filter(f"NOT {MALFORMED}").drop(MALFORMED)
    else:
        df = read_csv(spark, source, schema, multiline=multiline)
    return materialise(df) if scanned_often else df

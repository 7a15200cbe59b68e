"""Helpers for creating DataFrames from in-memory data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tocsin.schema import FORM_SCHEMA, FORM_FIELDS, REQUEST_ID


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create prediction requests from dictionaries, with string fields as in a form submission.

    Missing fields are null and left for validation to report. A missing ``request_id``
    defaults to the record's zero-based index.
    """

    def to_row(index: int, record: Mapping[str, object]) -> list:
        values = (record.get(name) for name in FORM_FIELDS)
        string_values = [None if value is None else str(value) for value in values]
        return [record.get(REQUEST_ID, index), *string_values]

    schema = StructType([StructField(REQUEST_ID, LongType()), *FORM_SCHEMA])
    return local_table(
        spark,
        (to_row(*indexed_record) for indexed_record in enumerate(records)),
        schema,
    )

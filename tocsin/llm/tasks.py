"""Helpers for running NumPy code on DataFrame text columns in size-bounded chunks.

Texts are never split or truncated: a text that exceeds the chunk size gets its own chunk.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.functions.sql_text import quoted, unique_column_name

Model = TypeVar("Model")
# One list or array per output column.
Columns = Sequence[Sequence]

# Intermediate arrays use roughly 50 times the chunk size in memory.
_CHUNK_BYTES = 400_000
# Fixed per-row overhead, which caps the number of rows in a chunk when texts are short.
_ROW_BYTES = 500
# A task aggregates and flushes its partial counts once it has buffered this many rows.
_MAX_BUFFERED_COUNTS = 400_000


def sanitise_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def with_text_annotations(
    df: DataFrame,
    annotate_fn: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns computed by ``annotate_fn``. Only the text column is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch([texts], ["text"]))
        return pa.concat_arrays(
            [
                _to_record_batch(annotate_fn(c[0]), arrow_schema).to_struct_array()
                for c in chunks
            ]
        )

    # Prevent Spark from duplicating the UDF call in every filter on its result.
    nondeterministic_udf = annotate_udf.asNondeterministic()
    struct_col = unique_column_name("_described", df.columns)
    output_cols = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, nondeterministic_udf(sanitise_text(column)))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows and texts with the original columns of ``docs``.

    The transform receives ``doc_id`` and ``text``. The other columns are packed into a struct so
    that columns it adds cannot overwrite them.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted, docs.drop("text").columns)).alias("rest"),
    )
    columns = (
        F.col("text") if name == "text" else F.col("rest")[name]
        for name in docs.columns
    )
    return transform(packed_df).select(*columns).toDF(*docs.columns)


def flat_map_chunks(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each chunk, producing any number of output rows per chunk."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(map_fn(chunk), arrow_schema)
            for batch in batches
            for chunk in _split_batch(batch)
        )

    return df.mapInArrow(map_partition, schema)


def sum_by_key(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keys: Sequence[str],
) -> DataFrame:
    """Apply ``count_fn`` to each chunk and sum the results by key, with map-side aggregation."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    value_cols = [name for name in arrow_schema.names if name not in keys]

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer, arrow_schema).group_by(
            keys, use_threads=False
        )
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        columns = [
            sums[name if name in keys else f"{name}_sum"] for name in arrow_schema.names
        ]
        return pa.table(columns, schema=arrow_schema).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            buffer.append(_to_record_batch(count_fn(chunk), arrow_schema))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from aggregate_buffer(buffer)
                buffer = []
        yield from aggregate_buffer(buffer)

    partial_sums = df.mapInArrow(aggregate_partition, schema)
    return partial_sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def broadcast_model(spark: SparkSession, model: Model) -> "Broadcast[Model]":
    """Broadcast a size-bounded model along with its code. Each worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serialises a model with cloudpickle and unpickles as the model itself.

    A plain broadcast would pickle the model's classes by reference.
    """

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    cumulative_bytes = np.cumsum(row_bytes)
    start = 0
    while start < len(batch):
        byte_limit = cumulative_bytes[start] - row_bytes[start] + _CHUNK_BYTES
        end = max(
            start + 1, int(np.searchsorted(cumulative_bytes, byte_limit, side="right"))
        )
        yield batch.slice(start, end - start)
        start = end


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, reinterpreting uint64 hashes as Spark's signed longs."""
    arrays = []
    for column, field in zip(columns, arrow_schema, strict=True):
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        arrays.append(pa.array(column, field.type))
    return pa.record_batch(arrays, schema=arrow_schema)

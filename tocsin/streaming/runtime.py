"""Shared streaming utilities for sources, triggers, checkpoints and sinks."""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tocsin import settings
from tocsin.sources.filesystem import Location, join_path
from tocsin.sources.scratch import short_lived
from tocsin.sources.store import StoredTable
from tocsin.sources.tables import Source

# Use RocksDB because deduplication state never expires and would outgrow the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and rate limits for a streaming query.

    Without an ``interval``, such as ``"30 seconds"``, the query processes available data and stops.
    Each micro-batch is limited to ``max_bytes`` of input, or to ``max_files`` files if that is set,
    so a backlog is split across several batches. No file is skipped.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, trigger_options: Pace
) -> DataStreamReader:
    """Create a rate-limited stream reader that reads new files regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger_options.max_files:
        return reader.option("maxFilesPerTrigger", trigger_options.max_files)
    return reader.option("maxBytesPerTrigger", trigger_options.max_bytes)


def open_stream(
    spark: SparkSession, source: Source, schema: StructType, trigger_options: Pace
) -> DataFrame:
    """Stream Parquet files from a path, or return ``source`` unchanged if it is a DataFrame.

    The path may be a table written by :func:`start_append_query`, such as the ingested incidents.
    """
    if isinstance(source, DataFrame):
        return source
    if StoredTable(spark, source).exists():
        raise ValueError(
            f"{source} is a versioned table; a stream needs a folder of plain files"
        )
    # Spark's file source only accepts directories and globs, so express a single file as a glob.
    parent_dir, separator, name = source.rstrip("/").rpartition("/")
    is_file = Location(spark, source).is_file()
    location = f"{parent_dir}{separator}{{{name}}}" if is_file else source
    return (
        create_file_stream_reader(spark, trigger_options)
        .schema(schema)
        .parquet(location)
    )


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Exact duplicates are first
    dropped map-side, so that skew from a heavily repeated record cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def start_append_query(
    df: DataFrame, output: str, trigger_options: Pace
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table at ``output``."""
    writer = df.writeStream.format("parquet").option("path", output)
    return _start_query(df.sparkSession, writer, output, trigger_options)


def start_upsert_query(
    totals_df: DataFrame, keys: Sequence[str], output: str, trigger_options: Pace
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch into the table at ``output``.

    Rows contain running totals rather than increments, so replaying a batch is idempotent.
    """
    table = StoredTable(totals_df.sparkSession, output)
    return start_foreach_batch_query(
        totals_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        output,
        trigger_options,
        "update",
    )


def start_foreach_batch_query(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    output: str,
    trigger_options: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and a load id that is stable across replays.

    Intermediate results created by the handler are deleted after each call.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            batch_handler(batch_df, f"batch-{batch_id}")

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, output, trigger_options)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, trigger_options: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    default_conf = dict(_ROCKSDB_STATE_CONF)
    if settings.is_local(spark):
        # Each shuffle partition has its own state store; the default 200 is wasteful in local mode.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK, settings.unless_set(spark, default_conf):
        return writer.trigger(**trigger).start(
            checkpointLocation=join_path(output, "_checkpoint")
        )

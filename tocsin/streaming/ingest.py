"""Streaming ingestion of incident CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tocsin.schema import INCIDENT_ID, RECEIVED_AT, RECEIVED_INCIDENT_SCHEMA
from tocsin.sources.csv_files import FILE, LINE, MALFORMED, parse_lines, read_lines
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import materialise
from tocsin.sources.store import StoredTable
from tocsin.streaming.runtime import (
    Pace,
    start_append_query,
    create_file_stream_reader,
    start_foreach_batch_query,
)

INCIDENTS = "incidents"
QUARANTINE = "quarantine"
LOAD_LOG = "load_log"
INGESTED_INCIDENT_SCHEMA = StructType(
    [*RECEIVED_INCIDENT_SCHEMA, StructField(FILE, StringType())]
)

# Micro-batch timestamp in UTC. Spark reuses the same value if the batch is replayed.
_NOW = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"


def stream_csv_ingest(
    spark: SparkSession, source: str, output: str, *, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Ingest each new file exactly once into three tables under ``output``.

    ``incidents`` holds the valid records with their source ``file`` and ``received_at`` timestamp.
    It is written by Spark's file sink, so downstream queries can use it as a streaming source.
    ``quarantine`` holds the raw malformed lines, and ``load_log`` one row per file. A second query
    writes these two, so the log matches ``incidents`` only once both queries have processed a file.
    """
    parsed_df = parse_lines(read_lines(create_file_stream_reader(spark, pace), source))
    valid_df = parsed_df.filter(f"NOT {MALFORMED}").withColumn(
        RECEIVED_AT, F.expr(_NOW)
    )
    parse_status_df = parsed_df.selectExpr(
        FILE, INCIDENT_ID, MALFORMED, f"IF({MALFORMED}, {LINE}, NULL) AS {LINE}"
    )
    audit_tables = {}
    for name, df in _build_audit_tables(parse_status_df).items():
        audit_tables[name] = StoredTable(spark, join_path(output, name))
        audit_tables[name].declare(df.schema)

    def write_audit_tables(batch_df: DataFrame, load_id: str) -> None:
        for name, df in _build_audit_tables(materialise(batch_df)).items():
            audit_tables[name].append(df, load_id)

    return [
        start_append_query(
            valid_df.select(INGESTED_INCIDENT_SCHEMA.names),
            join_path(output, INCIDENTS),
            pace,
        ),
        start_foreach_batch_query(parse_status_df, write_audit_tables, output, pace),
    ]


def _build_audit_tables(parse_status_df: DataFrame) -> dict[str, DataFrame]:
    """Return the quarantine and load log DataFrames, keyed by table name in write order."""
    return {
        QUARANTINE: parse_status_df.filter(MALFORMED).select(FILE, LINE),
        LOAD_LOG: parse_status_df.groupBy(FILE).agg(
            F.expr(f"count_if(NOT {MALFORMED}) AS n_accepted"),
            F.expr(f"count_if({MALFORMED}) AS n_rejected"),
            F.expr(
                f"min({INCIDENT_ID}) FILTER (WHERE NOT {MALFORMED}) AS min_incident_id"
            ),
            F.expr(
                f"max({INCIDENT_ID}) FILTER (WHERE NOT {MALFORMED}) AS max_incident_id"
            ),
        ),
    }

"""End-to-end streaming pipeline from CSV ingestion to predictions, alerts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.model.classifier import CONFIDENCE, PREDICTED, Model, score
from tocsin.model.storage import load_model
from tocsin.operators.rules import match_rules
from tocsin.schema import (
    INCIDENT_ID,
    RECEIVED_AT,
    RULE_CONDITIONS,
    TARGET,
    TOTAL_CASUALTIES,
)
from tocsin.sources.csv_files import FILE
from tocsin.sources.filesystem import join_path
from tocsin.sources.records import local_table
from tocsin.sources.scratch import checkpoint
from tocsin.sources.store import StoredTable, read_stored
from tocsin.sources.tables import Source, read_input
from tocsin.streaming.ingest import (
    INCIDENTS,
    INGESTED_INCIDENT_SCHEMA,
    stream_csv_ingest,
)
from tocsin.streaming.runtime import (
    Pace,
    await_all,
    start_foreach_batch_query,
    open_stream,
)
from tocsin.streaming.totals import stream_reports

PREDICTIONS = "predictions"
ALERTS = "alerts"
REPORTS = "reports"
# Surrogate key for joining alerts to predictions, since incident ids may be null or duplicated.
RECORD_KEY_COLUMNS = ["batch", "record_no"]


def stream_live_service(
    spark: SparkSession,
    source: str,
    model: str,
    rules: Source,
    output: str,
    *,
    pace: Pace = Pace(),
) -> list[StreamingQuery]:
    """Ingest incoming CSV files, predict attack types, generate alerts and update reports.

    ``output`` holds the three ``stream-ingest`` tables, ``predictions``, ``alerts``, and the
    ``stream-reports`` tables under ``reports``. Watch rules fall back to the predicted attack type
    for unlabelled records. The model and rules are loaded at startup.

    Downstream queries stream from the incidents table, each with its own checkpoint. Without a
    trigger interval, this function therefore waits for ingestion to finish before starting them.
    """
    classifier = load_model(spark, model)
    rules_df = checkpoint(read_input(spark, rules))
    ingest_queries = stream_csv_ingest(spark, source, output, pace=pace)
    if not pace.interval:
        await_all(*ingest_queries)
    predictions_table, alerts_table = (
        StoredTable(spark, join_path(output, name)) for name in (PREDICTIONS, ALERTS)
    )
    empty_predictions_df = _predict(
        local_table(spark, [], INGESTED_INCIDENT_SCHEMA), classifier, ""
    )
    predictions_table.declare(empty_predictions_df.schema)
    alerts_table.declare(_build_alerts(empty_predictions_df, rules_df).schema)

    def predict_and_alert(batch_df: DataFrame, load_id: str) -> None:
        predictions_table.append(_predict(batch_df, classifier, load_id), load_id)
        # Read back the committed predictions so record numbers stay stable, even on replay.
        alerts_table.append(
            _build_alerts(predictions_table.read(last_writes=1), rules_df), load_id
        )

    incidents_df = open_stream(
        spark, join_path(output, INCIDENTS), INGESTED_INCIDENT_SCHEMA, pace
    )
    return [
        *ingest_queries,
        start_foreach_batch_query(
            incidents_df, predict_and_alert, join_path(output, PREDICTIONS), pace
        ),
        *stream_reports(spark, incidents_df, join_path(output, REPORTS), pace=pace),
    ]


def read_predictions_with_alert_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the service's stored predictions with the alert count for each."""
    predictions_df, alerts_df = (
        read_stored(spark, join_path(output, name)) for name in (PREDICTIONS, ALERTS)
    )
    alert_counts_df = alerts_df.groupBy(RECORD_KEY_COLUMNS).agg(
        F.count("*").alias("n_alerts")
    )
    return predictions_df.join(alert_counts_df, RECORD_KEY_COLUMNS, "left").fillna(
        0, "n_alerts"
    )


def _predict(incidents_df: DataFrame, model: Model, load_id: str) -> DataFrame:
    return score(incidents_df, model).select(
        F.lit(load_id).alias("batch"),
        F.monotonically_increasing_id().alias("record_no"),
        FILE,
        INCIDENT_ID,
        RECEIVED_AT,
        *RULE_CONDITIONS,
        F.expr(f"feature_nkill + feature_nwound AS {TOTAL_CASUALTIES}"),
        PREDICTED,
        CONFIDENCE,
        F.coalesce(TARGET, PREDICTED).alias("attack_type"),
    )


def _build_alerts(predictions_df: DataFrame, rules: DataFrame) -> DataFrame:
    matches_df = match_rules(
        predictions_df.withColumn(TARGET, F.col("attack_type")), rules
    )
    return matches_df.select(
        "rule_id", FILE, INCIDENT_ID, RECEIVED_AT, TOTAL_CASUALTIES, *RECORD_KEY_COLUMNS
    )

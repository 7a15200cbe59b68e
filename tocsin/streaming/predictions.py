"""Streaming inference for incoming prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.concurrency import run_concurrently
from tocsin.jobs.scoring import score_requests
from tocsin.model.classifier import CONFIDENCE, PREDICTED
from tocsin.model.storage import load_model
from tocsin.operators.validation import validate_records
from tocsin.schema import RECEIVED_AT, REQUEST_SCHEMA, REQUEST_ID
from tocsin.sources.filesystem import join_path
from tocsin.sources.store import StoredTable
from tocsin.sources.tables import Source
from tocsin.streaming.runtime import Pace, start_foreach_batch_query, open_stream

ANSWERS, REJECTS = "answers", "rejects"


def stream_predict(
    spark: SparkSession, source: Source, model: str, output: str, *, pace: Pace = Pace()
) -> StreamingQuery:
    """Validate and score each request using the model loaded at startup.

    Predictions are appended to ``output/answers``. Invalid requests go to ``output/rejects`` with
    their raw values and validation errors. The query is stateless.
    """
    classifier = load_model(spark, model)
    answers_table, rejects_table = (
        StoredTable(spark, join_path(output, name)) for name in (ANSWERS, REJECTS)
    )

    def score_batch(requests_df: DataFrame, load_id: str) -> None:
        valid_df = score_requests(requests_df, classifier).filter("valid")
        predictions_df = valid_df.select(REQUEST_ID, RECEIVED_AT, PREDICTED, CONFIDENCE)
        invalid_df = validate_records(requests_df).filter("NOT valid").drop("valid")
        run_concurrently(
            spark,
            [
                lambda: answers_table.append(predictions_df, load_id),
                lambda: rejects_table.append(invalid_df, load_id),
            ],
        )

    return start_foreach_batch_query(
        open_stream(spark, source, REQUEST_SCHEMA, pace), score_batch, output, pace
    )

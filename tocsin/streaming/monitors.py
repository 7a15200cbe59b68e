"""Streaming monitors for model accuracy and request data quality."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.functions.parsing import week_start
from tocsin.model.classifier import CONFIDENCE, score
from tocsin.model.evaluation import IS_CORRECT
from tocsin.model.storage import load_model, load_vocabulary
from tocsin.model.vocabulary import count_unseen, encode_with_unseen
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.operators.validation import validate_records
from tocsin.schema import (
    RECEIVED_AT,
    RECEIVED_INCIDENT_SCHEMA,
    REQUEST_SCHEMA,
    REQUEST_ID,
)
from tocsin.sources.tables import Source
from tocsin.streaming.runtime import (
    Pace,
    deduplicate_stream,
    start_upsert_query,
    open_stream,
)


def stream_accuracy_monitor(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    pace: Pace = Pace(),
    weeks: int = 4,
) -> StreamingQuery:
    """Track model accuracy and mean confidence over sliding windows that start every Monday.

    Each window spans ``weeks`` weeks of ``received_at``. The state holds one row per window.
    """
    labelled_df = drop_unlabeled(
        open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    )
    window_metrics_df = (
        score(labelled_df, load_model(spark, model))
        .select(
            week_start(F.to_date(RECEIVED_AT)).alias("week"),
            F.expr(f"{IS_CORRECT} AS correct"),
            CONFIDENCE,
        )
        .withColumn("weeks_back", F.expr(f"explode(sequence(0, {weeks - 1}))"))
        .groupBy(F.expr("date_sub(week, 7 * weeks_back) AS window_start"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(correct) AS n_correct"),
            F.expr("count_if(correct) / count(*) AS accuracy"),
            F.expr(f"avg({CONFIDENCE}) AS mean_confidence"),
        )
    )
    return start_upsert_query(window_metrics_df, ["window_start"], output, pace)


def stream_request_health(
    spark: SparkSession, source: Source, model: str, output: str, *, pace: Pace = Pace()
) -> StreamingQuery:
    """Track exact daily counts of raw rows and of distinct, invalid and unseen-category requests.

    ``n_with_unseen`` counts valid requests with at least one categorical value that is not in the
    model's vocabulary.
    """
    vocabulary = load_vocabulary(spark, model)
    requests_df = open_stream(spark, source, REQUEST_SCHEMA, pace).withColumn(
        "received_date", F.to_date(RECEIVED_AT)
    )
    validated_df = encode_with_unseen(validate_records(requests_df), vocabulary).select(
        "received_date", REQUEST_ID, "valid", count_unseen(vocabulary).alias("n_unseen")
    )
    # Union deduplicated requests (``valid`` is set) with raw rows (``valid`` is null) to count both.
    daily_metrics_df = (
        deduplicate_stream(validated_df, REQUEST_ID)
        .unionByName(requests_df.select("received_date"), allowMissingColumns=True)
        .groupBy("received_date")
        .agg(
            F.expr("count_if(valid IS NULL) AS n_rows"),
            F.expr("count(valid) AS n_requests"),
            F.expr("count_if(NOT valid) AS n_invalid"),
            F.expr("count_if(valid AND n_unseen > 0) AS n_with_unseen"),
        )
    )
    return start_upsert_query(daily_metrics_df, ["received_date"], output, pace)

"""Continuous scoring and classifier retraining on the incident stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs.selection import Contest
from tocsin.model.classifier import CONFIDENCE, PREDICTED, score
from tocsin.model.evaluation import ACTUAL
from tocsin.model.storage import load_model
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.operators.splitting import train_test_split
from tocsin.schema import (
    FEATURES,
    INCIDENT_ID,
    RECEIVED_AT,
    RECEIVED_INCIDENT_SCHEMA,
    TARGET,
)
from tocsin.sources.filesystem import join_path
from tocsin.sources.store import StoredTable, VersionedFolder
from tocsin.sources.tables import Source
from tocsin.streaming.runtime import Pace, start_foreach_batch_query, open_stream

PREDICTIONS = "predictions"
EXAMPLES = "examples"
MODEL = "model"


def stream_retrain(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    pace: Pace = Pace(),
    window: int = 8,
) -> StreamingQuery:
    """Score each micro-batch with the current model before retraining on its labels.

    ``output/predictions`` therefore gives out-of-sample accuracy per ``batch``. After each batch, a
    challenger is fitted on the labelled rows of the latest ``window`` batches, which picks up new
    locations and attack types and keeps the per-batch cost from growing over time. It is promoted
    if it outperforms the current model on the holdout set. The stream starts from ``model`` and
    publishes the current model to ``output/model``, where other jobs can load it.

    The model is published last, so a replayed batch either uses the model that originally scored it
    or is skipped because its predictions are already committed.
    """
    predictions_table = StoredTable(spark, join_path(output, PREDICTIONS))
    examples_table = StoredTable(spark, join_path(output, EXAMPLES))
    published_model_path = join_path(output, MODEL)

    def score_and_retrain(batch_df: DataFrame, load_id: str) -> None:
        model_versions = VersionedFolder(spark, published_model_path)
        if model_versions.has_load(load_id):
            return
        current_model = load_model(
            spark, published_model_path if model_versions.live_paths() else model
        )
        scored_df = score(batch_df, current_model).select(
            INCIDENT_ID,
            RECEIVED_AT,
            F.lit(load_id).alias("batch"),
            F.col(TARGET).alias(ACTUAL),
            PREDICTED,
            CONFIDENCE,
        )
        predictions_table.append(scored_df, load_id)

        labelled_df = drop_unlabeled(batch_df).select(INCIDENT_ID, TARGET, *FEATURES)
        new_training_df, _ = train_test_split(labelled_df)
        examples_table.append(labelled_df, load_id)
        if not new_training_df.isEmpty():
            Contest.hold(
                examples_table.read(last_writes=window), current_model
            ).publish(published_model_path, load_id)

    incidents_df = open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    return start_foreach_batch_query(incidents_df, score_and_retrain, output, pace)

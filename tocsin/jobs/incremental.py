"""Incremental jobs that update tables per load, at a cost independent of earlier loads."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.model.classifier import (
    CONFIDENCE,
    PREDICTED,
    PREDICTION,
    Model,
    decode_prediction,
    score,
)
from tocsin.model.storage import fingerprint, load_model
from tocsin.operators.cleaning import clean_incidents
from tocsin.operators.counting import sum_by
from tocsin.schema import INCIDENT_ID, RECEIVED_AT, TARGET
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import checkpoint, materialise
from tocsin.sources.store import StoredTable
from tocsin.sources.tables import Source, read_input

# Subdirectory of a prediction table that holds the change log of each rollout.
CHANGES = "_changes"

_PREDICTION_COLUMNS = (INCIDENT_ID, RECEIVED_AT, PREDICTED, CONFIDENCE)
# Partition by month: loads are mostly recent, so upserts leave older partitions untouched.
_MONTH = f"nvl(100 * year({RECEIVED_AT}) + month({RECEIVED_AT}), 0)"
_AGGREGATION_KEYS = ("iyear", "region_txt", "country_txt", TARGET)


def upsert_predictions(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
) -> None:
    """Score one load and upsert it into the prediction table at ``output`` by ``incident_id``.

    Loads may overlap, arrive out of order and be rerun. The table metadata records which model
    scored each load.
    """
    classifier = load_model(spark, model)
    predictions = _build_predictions(
        read_input(spark, source, input_format), classifier
    )
    metadata = {"model": fingerprint(classifier)}
    StoredTable(spark, output).upsert(
        predictions, [INCIDENT_ID], partition=F.expr(_MONTH), note=metadata
    )


def rescore_predictions(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Rescore the prediction table at ``output`` with ``model``, using incidents from ``source``.

    The table is replaced in one commit, so readers never see a mix of two models. Incidents whose
    label changed are logged under ``output/_changes/<rollout>``, and the table metadata records the
    rollout and the model. A table already scored entirely by this model is left unchanged.

    Returns the table with each row's ``previous_label`` and whether the rollout ``changed`` it.
    """
    classifier = load_model(spark, model)
    table = StoredTable(spark, output)
    previous = table.read().select(
        INCIDENT_ID, F.col(PREDICTED).alias("previous_label")
    )
    metadata = {"model": fingerprint(classifier), "rollout": uuid.uuid4().hex}
    if any(stored.get("model") != metadata["model"] for stored in table.notes()):
        predictions = _build_predictions(
            read_input(spark, source, input_format), classifier
        )
        joined = materialise(previous.join(predictions, INCIDENT_ID, "left"))
        if missing := joined.filter(F.isnull(PREDICTED)).first():
            raise ValueError(
                f"The source lacks stored incidents, such as {missing[INCIDENT_ID]}"
            )
        changes = joined.filter(f"{PREDICTED} <> previous_label").select(
            INCIDENT_ID, "previous_label", PREDICTED
        )
        changes.write.parquet(join_path(output, CHANGES, metadata["rollout"]))
        rescored = joined.select(*_PREDICTION_COLUMNS)
        table.upsert(
            rescored,
            [INCIDENT_ID],
            partition=F.expr(_MONTH),
            replace_all=True,
            note=metadata,
        )

    rollout = table.notes()[0].get("rollout")
    log = (
        spark.read.parquet(join_path(output, CHANGES, rollout))
        if rollout
        else previous.limit(0)
    )
    with_changes = table.read().join(log.drop(PREDICTED), INCIDENT_ID, "left")
    return with_changes.selectExpr(
        *_PREDICTION_COLUMNS,
        f"nvl(previous_label, {PREDICTED}) AS previous_label",
        "previous_label IS NOT NULL AS changed",
    )


def _build_predictions(incidents: DataFrame, model: Model) -> DataFrame:
    return (
        score(incidents, model)
        .select(INCIDENT_ID, RECEIVED_AT, PREDICTION, CONFIDENCE)
        .dropDuplicates([INCIDENT_ID])
        .withColumn(PREDICTED, decode_prediction(model.classes))
        .select(*_PREDICTION_COLUMNS)
    )


def merge_report_totals(
    spark: SparkSession, source: Source, output: str, *, input_format: str = "parquet"
) -> None:
    """Add one load to the counts and casualties per year, region, country and attack type.

    Loads must not share incidents. Each load is identified by a fingerprint of its ids, which is
    committed with the new totals, so reruns are idempotent even when read from different files.
    """
    load_totals = checkpoint(
        clean_incidents(read_input(spark, source, input_format))
        .groupBy(*_AGGREGATION_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.sum("nkill").alias("nkill"),
            F.sum("nwound").alias("nwound"),
            F.sum(F.xxhash64(INCIDENT_ID).cast("decimal(28, 0)")).alias("ids"),
        )
    )
    (load_id,) = load_totals.selectExpr(
        "concat_ws('-', 'load', sum(n), sum(ids))"
    ).first()
    table = StoredTable(spark, output)
    subtotals = load_totals.drop("ids")
    if table.exists():
        subtotals = subtotals.unionByName(table.read())
    table.replace(
        sum_by(subtotals, _AGGREGATION_KEYS, ["n", "nkill", "nwound"]), load_id
    )

"""Queries that run a streaming job over an entire table and return its final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.schema import TARGET
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import scratch_location
from tocsin.sources.store import read_stored
from tocsin.sources.tables import Source, read_table, table_location
from tocsin.streaming import alerts, monitors, predictions, totals
from tocsin.streaming.runtime import await_all


def _run_to_completion(
    job: Callable[..., StreamingQuery], spark: SparkSession, *inputs: Source
) -> str:
    """Run a streaming job until all available input is processed and return its output path."""
    output_path = scratch_location(spark, job.__name__)
    await_all(job(spark, *inputs, output_path))
    return output_path


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for all valid requests."""
    requests_path = table_location(data_dir, "form_requests")
    output_path = _run_to_completion(
        predictions.stream_predict, spark, requests_path, data_dir
    )
    return read_stored(spark, join_path(output_path, predictions.ANSWERS))


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three streaming reports as ``report``, ``key_a``, ``key_b`` and ``value``."""
    output_path = scratch_location(spark, "stream_reports")
    await_all(
        *totals.stream_reports(
            spark, table_location(data_dir, "incidents"), output_path
        )
    )

    def read_report(
        report_name: str, key_a: str, key_b: str, value_col: str
    ) -> DataFrame:
        report_df = read_stored(spark, join_path(output_path, report_name))
        projected_df = report_df.selectExpr(
            f"'{report_name}'", key_a, key_b, f"double({value_col})"
        )
        return projected_df.toDF("report", "key_a", "key_b", "value")

    return (
        read_report("top_attack_types", TARGET, "string(NULL)", "n")
        .union(read_report("region_attack_pivot", "region_txt", TARGET, "n"))
        .union(read_report("casualty_correlation", "col_a", "col_b", "corr"))
    )


def stream_daily_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated incident, death and injury totals per day and region."""
    incidents_path = table_location(data_dir, "incidents")
    return read_stored(
        spark, _run_to_completion(totals.stream_daily_casualties, spark, incidents_path)
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's accuracy and confidence over sliding four-week windows."""
    incidents_path = table_location(data_dir, "incidents")
    return read_stored(
        spark,
        _run_to_completion(
            monitors.stream_accuracy_monitor, spark, incidents_path, data_dir
        ),
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of input rows and of distinct, invalid and unseen-category requests."""
    requests_path = table_location(data_dir, "form_requests")
    return read_stored(
        spark,
        _run_to_completion(
            monitors.stream_request_health, spark, requests_path, data_dir
        ),
    )


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per matching pair of watch rule and incident."""
    incidents_path = table_location(data_dir, "incidents")
    rules_df = read_table(spark, data_dir, "watch_rules")
    return read_stored(
        spark,
        _run_to_completion(alerts.stream_rule_alerts, spark, incidents_path, rules_df),
    )


def stream_casualty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incident above its type's upper casualty fence in the training data."""
    incidents_path = table_location(data_dir, "incidents")
    training_df = read_table(spark, data_dir, "training_incidents")
    return read_stored(
        spark,
        _run_to_completion(
            alerts.stream_casualty_alerts, spark, incidents_path, training_df
        ),
    )


def stream_country_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a country's incident count exceeded three times its baseline."""
    incidents_path = table_location(data_dir, "incidents")
    return read_stored(
        spark, _run_to_completion(alerts.stream_country_surges, spark, incidents_path)
    )


def learned_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert and reason per incident that is anomalous relative to the training data."""
    incidents_path = table_location(data_dir, "incidents")
    training_df = read_table(spark, data_dir, "training_incidents")
    return read_stored(
        spark,
        _run_to_completion(
            alerts.stream_anomaly_alerts, spark, incidents_path, training_df
        ),
    )

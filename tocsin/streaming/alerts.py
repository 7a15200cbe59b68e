"""Streaming incident alerts: rule matches, casualty outliers, anomalies and weekly surges.

The alert streams deduplicate after filtering, so their state grows with the number of alerts
rather than the number of incidents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.functions.parsing import calendar_date, week_start
from tocsin.model.anomaly import (
    SCORE,
    fit_anomaly_profile,
    load_profile,
    save_profile,
    score_anomalies,
)
from tocsin.operators.boxes import compute_fences
from tocsin.operators.cleaning import coerce_measures, total_casualties
from tocsin.operators.counting import count_by
from tocsin.operators.lookup import lookup
from tocsin.operators.rules import match_rules
from tocsin.operators.trends import weekly_surges
from tocsin.schema import (
    DATE_FIELDS,
    INCIDENT_ID,
    RECEIVED_AT,
    RECEIVED_INCIDENT_SCHEMA,
    TARGET,
    TOTAL_CASUALTIES,
)
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import checkpoint
from tocsin.sources.store import StoredTable, VersionedFolder
from tocsin.sources.tables import Source, read_input
from tocsin.streaming.runtime import (
    Pace,
    start_append_query,
    deduplicate_stream,
    start_foreach_batch_query,
    open_stream,
)


def stream_rule_alerts(
    spark: SparkSession,
    source: Source,
    rules: Source,
    output: str,
    *,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append an alert for each watch rule that an incident matches.

    Rules are loaded at startup. Restart the stream to apply updated rules to subsequent incidents.
    """
    incidents_df = _with_casualties(
        open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    )
    matches_df = match_rules(incidents_df, read_input(spark, rules))
    alerts_df = matches_df.select("rule_id", INCIDENT_ID, RECEIVED_AT, TOTAL_CASUALTIES)
    return start_append_query(
        deduplicate_stream(alerts_df, "rule_id", INCIDENT_ID), output, pace
    )


def stream_casualty_alerts(
    spark: SparkSession,
    source: Source,
    training: Source,
    output: str,
    *,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append an alert when an incident's casualties exceed its attack type's upper box plot fence.

    Fences are computed from ``training`` on the first run, saved under ``output`` and then reused.
    """
    fences_table = StoredTable(spark, join_path(output, "_fences"))
    if not fences_table.exists():
        training_df = _with_casualties(read_input(spark, training))
        fences_table.replace(compute_fences(training_df, TARGET, TOTAL_CASUALTIES))
    incidents_df = _with_casualties(
        open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    )
    alerts_df = (
        lookup(incidents_df, fences_table.read(), [TARGET])
        .filter(f"{TOTAL_CASUALTIES} > fence_hi")
        .select(INCIDENT_ID, TARGET, TOTAL_CASUALTIES, "fence_hi")
    )
    return start_append_query(deduplicate_stream(alerts_df, INCIDENT_ID), output, pace)


def stream_anomaly_alerts(
    spark: SparkSession,
    source: Source,
    training: Source,
    output: str,
    *,
    pace: Pace = Pace(),
    alert_rate: float = 0.005,
) -> StreamingQuery:
    """Append an alert, with a reason, for each incident whose anomaly score exceeds the threshold.

    The profile is fitted on ``training`` on the first run, saved under ``output`` and then reused.
    """
    profile_path = join_path(output, "_profile")
    if not VersionedFolder(spark, profile_path).live_paths():
        save_profile(
            fit_anomaly_profile(read_input(spark, training), alert_rate), profile_path
        )
    profile = load_profile(spark, profile_path)
    alerts_df = (
        score_anomalies(
            open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace), profile
        )
        .withColumn("threshold", F.lit(profile.threshold))
        .filter(f"{SCORE} > threshold")
        .select(
            INCIDENT_ID,
            RECEIVED_AT,
            "country_txt",
            TARGET,
            SCORE,
            "threshold",
            "reason",
        )
    )
    return start_append_query(deduplicate_stream(alerts_df, INCIDENT_ID), output, pace)


def stream_country_surges(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    pace: Pace = Pace(),
    min_count: int = 3,
    factor: float = 3.0,
    weeks: int = 8,
) -> StreamingQuery:
    """Maintain a table of weeks in which a country's incident count far exceeds preceding weeks.

    The stream maintains a count of distinct incidents per country and week. Surges are recomputed
    from those counts after each micro-batch, so late-arriving data can retract a surge.
    """
    incidents_df = open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    dated_df = incidents_df.select(
        INCIDENT_ID, "country_txt", calendar_date(*DATE_FIELDS).alias("day")
    )
    deduplicated_df = deduplicate_stream(dated_df, INCIDENT_ID).dropna()
    weekly_counts_df = count_by(
        deduplicated_df, "country_txt", week_start(F.col("day")).alias("week_start")
    )
    table = StoredTable(spark, output)

    def write_surges(counts_df: DataFrame, _: str) -> None:
        table.replace(
            weekly_surges(
                checkpoint(counts_df), "country_txt", min_count, factor, weeks
            )
        )

    return start_foreach_batch_query(
        weekly_counts_df, write_surges, output, pace, "complete"
    )


def _with_casualties(incidents_df: DataFrame) -> DataFrame:
    return total_casualties(coerce_measures(incidents_df, ["nkill", "nwound"]))

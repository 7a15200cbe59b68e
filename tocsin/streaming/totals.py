"""Reports updated incrementally from the incident stream, without reprocessing earlier input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.functions.parsing import calendar_date
from tocsin.operators.cleaning import coerce_measures, fill_unknown, read_measures
from tocsin.operators.correlation import matrix_from_moments, compute_pairwise_moments
from tocsin.operators.counting import (
    count_and_sum_by,
    count_by,
    descending_order,
    sum_by,
)
from tocsin.operators.grids import full_grid
from tocsin.operators.ranking import top_k
from tocsin.schema import (
    DATE_FIELDS,
    INCIDENT_ID,
    MEASURES,
    RECEIVED_INCIDENT_SCHEMA,
    TARGET,
)
from tocsin.sources.filesystem import join_path
from tocsin.sources.scratch import checkpoint
from tocsin.sources.store import StoredTable
from tocsin.sources.tables import Source
from tocsin.streaming.runtime import (
    Pace,
    deduplicate_stream,
    start_foreach_batch_query,
    start_upsert_query,
    open_stream,
)

LIVE_REPORTS = ("top_attack_types", "region_attack_pivot", "casualty_correlation")


def stream_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    pace: Pace = Pace(),
    k: int = 10
) -> list[StreamingQuery]:
    """Maintain the three ``LIVE_REPORTS`` under ``output``, matching their batch equivalents.

    One query aggregates counts per region and attack type, and the other aggregates pairwise
    moments of the measures. They read disjoint columns, so no data is scanned twice.
    """
    incidents_df = open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    top_types_table, pivot_table, correlation_table = (
        StoredTable(spark, join_path(output, name)) for name in LIVE_REPORTS
    )

    def write_count_reports(batch_df: DataFrame, _: str) -> None:
        counts_df = checkpoint(batch_df)
        top_types_table.replace(
            top_k(sum_by(counts_df, [TARGET], ["n"]), descending_order("n", TARGET), k)
        )
        pivot_table.replace(full_grid(counts_df, "region_txt", TARGET))

    def write_correlation_report(moments_df: DataFrame, _: str) -> None:
        correlation_table.replace(matrix_from_moments(moments_df, MEASURES))

    counts_df = count_by(incidents_df, "region_txt", TARGET)
    moments_df = compute_pairwise_moments(read_measures(incidents_df), MEASURES)
    return [
        start_foreach_batch_query(
            aggregated_df, batch_handler, join_path(output, name), pace, "complete"
        )
        for name, aggregated_df, batch_handler in (
            ("_counts", counts_df, write_count_reports),
            ("_moments", moments_df, write_correlation_report),
        )
    ]


def stream_daily_casualties(
    spark: SparkSession, source: Source, output: str, *, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain daily incident, killed and wounded totals per region; late data updates past days.

    Incidents are deduplicated by id. Those without a valid date form one group per region.
    """
    keys = ["incident_date", "region_txt"]
    measures = ["nkill", "nwound"]
    incidents_df = open_stream(spark, source, RECEIVED_INCIDENT_SCHEMA, pace)
    cleaned_df = (
        coerce_measures(fill_unknown(incidents_df, ["region_txt"]), measures)
        .withColumn("incident_date", calendar_date(*DATE_FIELDS))
        .select(INCIDENT_ID, *keys, *measures)
    )
    daily_totals_df = count_and_sum_by(
        deduplicate_stream(cleaned_df, INCIDENT_ID), keys, measures
    )
    return start_upsert_query(daily_totals_df, keys, output, pace)

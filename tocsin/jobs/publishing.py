"""Jobs that publish the clean table, the training reports and the dataset reports."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tocsin.concurrency import run_concurrently
from tocsin.model.storage import load_model
from tocsin.operators.cleaning import clean_incidents, total_casualties
from tocsin.operators.counting import pre_aggregate
from tocsin.reports import dataset, training
from tocsin.schema import MEASURES, TARGET, TOTAL_CASUALTIES
from tocsin.sources.filesystem import join_path
from tocsin.sources.store import replace_table
from tocsin.sources.tables import Source, read_input


class _ReportSpec(NamedTuple):
    """A report's build function, its input rows and the column summed for its control total."""

    build: Callable[[DataFrame], DataFrame]
    rows: DataFrame
    control: str = "n"


def publish_clean_table(
    spark: SparkSession, source: Source, output: str, *, input_format: str = "parquet"
) -> DataFrame:
    """Clean the incidents, overwrite the table at ``output`` and return the stored table."""
    return replace_table(
        clean_incidents(read_input(spark, source, input_format)), output
    )


def publish_training_reports(
    spark: SparkSession, source: Source, output: str, *, input_format: str = "parquet"
) -> DataFrame:
    """Clean the training incidents and write each of their ten reports to ``output/<report>``.

    The input is scanned once. Returns each stored table's row count and control total.
    """
    by_date, by_location, by_casualties = pre_aggregate(
        clean_incidents(read_input(spark, source, input_format)),
        [
            ["iyear", "imonth"],
            ["region_txt", "country_txt", TARGET],
            [TARGET, "weaptype1_txt", TOTAL_CASUALTIES],
        ],
        summed=["nkill", "nwound"],
    )
    reports = {
        "count_by_year": _ReportSpec(training.count_by_year, by_date),
        "count_by_month": _ReportSpec(training.count_by_month, by_date),
        "top_countries": _ReportSpec(training.top_countries, by_location),
        "top_weapons": _ReportSpec(training.top_weapons, by_casualties),
        "attack_type_share": _ReportSpec(training.attack_type_share, by_location),
        "country_attack_crosstab": _ReportSpec(
            training.country_attack_crosstab, by_location
        ),
        "top_attack_types_by_casualties": _ReportSpec(
            training.top_attack_types_by_casualties,
            total_casualties(by_location),
            TOTAL_CASUALTIES,
        ),
        "casualties_by_region": _ReportSpec(
            training.casualties_by_region, by_location, "nkill"
        ),
        "casualty_box_by_attack_type": _ReportSpec(
            training.casualty_box_by_attack_type, by_casualties, "n_outliers"
        ),
        "casualty_density_by_weapon": _ReportSpec(
            training.casualty_density_by_weapon, by_casualties, "density"
        ),
    }
    return _publish(spark, reports, output)


def publish_dataset_reports(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
) -> DataFrame:
    """Write each of the six reports on a dataset and its scores to ``output/<report>``.

    The input is scanned twice, to aggregate it and to score it. CSV is parsed only once. Returns
    each stored table's row count and control total.
    """
    histogram = partial(dataset.probability_histogram, model=load_model(spark, model))
    incidents = read_input(spark, source, input_format, scanned_often=True)
    by_region, by_casualties = pre_aggregate(
        incidents, [["region_txt", TARGET], [TARGET, *MEASURES]]
    )
    reports = {
        "top_attack_types": _ReportSpec(dataset.top_attack_types, by_region),
        "region_attack_pivot": _ReportSpec(dataset.region_attack_pivot, by_region),
        "casualty_correlation": _ReportSpec(
            dataset.casualty_correlation, by_casualties, "corr"
        ),
        "deaths_box_by_attack_type": _ReportSpec(
            dataset.deaths_box_by_attack_type, by_casualties, "n_outliers"
        ),
        "wounds_box_by_attack_type": _ReportSpec(
            dataset.wounds_box_by_attack_type, by_casualties, "n_outliers"
        ),
        "probability_histogram": _ReportSpec(histogram, incidents),
    }
    return _publish(spark, reports, output)


def _publish(
    spark: SparkSession, reports: Mapping[str, _ReportSpec], output: str
) -> DataFrame:
    def publish_report(name: str) -> DataFrame:
        build, df, control = reports[name]
        return replace_table(build(df), join_path(output, name)).selectExpr(
            f"'{name}' AS report",
            "count(*) AS n_rows",
            f"nvl(sum(double({control})), 0D) AS total",
        )

    actions = [partial(publish_report, name) for name in reports]
    return reduce(DataFrame.union, run_concurrently(spark, actions))

"""Reporting queries for the training data and the current dataset."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs import publishing
from tocsin.model.storage import load_model
from tocsin.operators import sketches, trends
from tocsin.operators.cleaning import clean_incidents, coerce_measures, fill_unknown
from tocsin.operators.counting import most_frequent_per_group, rollup
from tocsin.reports import dataset, training
from tocsin.schema import CATEGORIES, TARGET, TOTAL_CASUALTIES
from tocsin.sources.scratch import scratch_location
from tocsin.sources.tables import read_table


def _read_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_incidents(read_table(spark, data_dir, "training_incidents"))


def _read_raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled training incidents per year."""
    return training.count_by_year(_read_clean_incidents(spark, data_dir))


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled training incidents per calendar month to show seasonality."""
    return training.count_by_month(_read_clean_incidents(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by number of labelled training incidents."""
    return training.top_countries(_read_clean_incidents(spark, data_dir))


def top_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten weapon types by number of labelled training incidents."""
    return training.top_weapons(_read_clean_incidents(spark, data_dir))


def attack_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of labelled training incidents per attack type."""
    return training.attack_type_share(_read_clean_incidents(spark, data_dir))


def top_attack_types_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten attack types by total casualties in the training data."""
    return training.top_attack_types_by_casualties(
        _read_clean_incidents(spark, data_dir)
    )


def casualties_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths and injuries per region in the training data, ranked by deaths descending."""
    return training.casualties_by_region(_read_clean_incidents(spark, data_dir))


def country_attack_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the training data by country and attack type, with 0 for missing combinations."""
    return training.country_attack_crosstab(_read_clean_incidents(spark, data_dir))


def casualty_box_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of casualties per attack type in the training data."""
    return training.casualty_box_by_attack_type(_read_clean_incidents(spark, data_dir))


def casualty_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training incidents whose casualty count is an outlier for their attack type."""
    return training.casualty_outliers(_read_clean_incidents(spark, data_dir))


def casualty_density_by_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violin plot densities of casualties per weapon type in the training data."""
    return training.casualty_density_by_weapon(_read_clean_incidents(spark, data_dir))


def casualty_box_by_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of casualties per weapon type for the violin plots' inner boxes."""
    return training.casualty_box_by_weapon(_read_clean_incidents(spark, data_dir))


def publish_training_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten training reports and return their row counts and control totals."""
    incidents_df = read_table(spark, data_dir, "training_incidents")
    return publishing.publish_training_reports(
        spark, incidents_df, scratch_location(spark, "reports")
    )


def top_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent attack types in the raw incidents, counting null as a type."""
    return dataset.top_attack_types(_read_raw_incidents(spark, data_dir))


def region_attack_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate raw incidents by region and attack type, with null for missing combinations."""
    return dataset.region_attack_pivot(_read_raw_incidents(spark, data_dir))


def casualty_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the six measures."""
    return dataset.casualty_correlation(_read_raw_incidents(spark, data_dir))


def casualty_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation matrix of the six measures."""
    return dataset.casualty_rank_correlation(_read_raw_incidents(spark, data_dir))


def deaths_box_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of deaths per attack type in the raw incidents."""
    return dataset.deaths_box_by_attack_type(_read_raw_incidents(spark, data_dir))


def wounds_box_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of injuries per attack type in the raw incidents."""
    return dataset.wounds_box_by_attack_type(_read_raw_incidents(spark, data_dir))


def deaths_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw incidents whose death count is an outlier for their attack type."""
    return dataset.measure_outliers(_read_raw_incidents(spark, data_dir), "nkill")


def wounds_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw incidents whose injury count is an outlier for their attack type."""
    return dataset.measure_outliers(_read_raw_incidents(spark, data_dir), "nwound")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the saved model's predicted probabilities for class 1."""
    return dataset.probability_histogram(
        _read_raw_incidents(spark, data_dir), load_model(spark, data_dir)
    )


def publish_dataset_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dataset reports and return their row counts and control totals."""
    output_path = scratch_location(spark, "reports")
    return publishing.publish_dataset_reports(
        spark, _read_raw_incidents(spark, data_dir), data_dir, output_path
    )


def casualty_rollup_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident, death and injury counts at each geographic level, from city to grand total."""
    incidents_df = coerce_measures(fill_unknown(_read_raw_incidents(spark, data_dir)))
    levels = ["region_txt", "country_txt", "provstate", "city"]
    return rollup(incidents_df, levels, ["nkill", "nwound"])


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten cities by incident count, with their share of its total."""
    return most_frequent_per_group(
        fill_unknown(_read_raw_incidents(spark, data_dir)), "country_txt", "city", 10
    )


def attack_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attack type's share of incidents per region and year, with the prior year's share."""
    return trends.yearly_shares(
        _read_raw_incidents(spark, data_dir), "region_txt", "iyear", TARGET
    )


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend and peak year of each country's annual incident counts."""
    return trends.yearly_trend(
        _read_raw_incidents(spark, data_dir), "country_txt", "iyear"
    )


def approx_casualty_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of casualties per country and attack type."""
    return sketches.approx_quantiles(
        clean_incidents(_read_raw_incidents(spark, data_dir)),
        ["country_txt", TARGET],
        TOTAL_CASUALTIES,
        {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95},
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's yearly and cumulative cardinality in the training data."""
    incidents_df = _read_clean_incidents(spark, data_dir).fillna({"iyear": 0})
    return sketches.approx_distinct_by_period(incidents_df, "iyear", CATEGORIES)


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities with at least 0.2% of all incidents without counting the long tail."""
    incidents_df = fill_unknown(_read_raw_incidents(spark, data_dir))
    return sketches.frequent_values(
        incidents_df, ["country_txt", "city"], min_share=0.002
    )

"""Reports on the current dataset. Each takes raw incidents, including duplicates."""

from pyspark.sql import DataFrame

from tocsin.model.classifier import Model, class_probability, score
from tocsin.operators.boxes import box_stats, find_outliers
from tocsin.operators.cleaning import read_measures
from tocsin.operators.correlation import correlation_matrix, rank_correlation_matrix
from tocsin.operators.counting import count_by, most_frequent
from tocsin.operators.distributions import histogram
from tocsin.operators.grids import full_grid, wide_grid
from tocsin.schema import INCIDENT_ID, MEASURES, TARGET


def top_attack_types(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent attack types, counting null as a separate group."""
    return most_frequent(incidents, TARGET, k)


def region_attack_pivot(incidents: DataFrame, *, wide: bool = False) -> DataFrame:
    """Count incidents by region and attack type for the stacked bar chart; empty cells are null."""
    build_grid = wide_grid if wide else full_grid
    return build_grid(count_by(incidents, "region_txt", TARGET), "region_txt", TARGET)


def casualty_correlation(incidents: DataFrame) -> DataFrame:
    """Compute Pearson correlations of the six measures over pairwise-complete parsed values."""
    return correlation_matrix(read_measures(incidents), MEASURES)


def casualty_rank_correlation(incidents: DataFrame) -> DataFrame:
    """Compute the measures' rank correlations, which are robust to mass-casualty outliers."""
    return rank_correlation_matrix(read_measures(incidents), MEASURES)


def deaths_box_by_attack_type(incidents: DataFrame) -> DataFrame:
    """Compute box plot statistics of deaths by attack type, using only parseable values."""
    return box_stats(read_measures(incidents, ["nkill"]), TARGET, "nkill")


def wounds_box_by_attack_type(incidents: DataFrame) -> DataFrame:
    """Compute box plot statistics of injuries by attack type, using only parseable values."""
    return box_stats(read_measures(incidents, ["nwound"]), TARGET, "nwound")


def measure_outliers(incidents: DataFrame, measure: str) -> DataFrame:
    """Return box plot outliers: rows whose ``measure`` is outside their attack type's fences."""
    outliers_df = find_outliers(read_measures(incidents, [measure]), TARGET, measure)
    return outliers_df.select(INCIDENT_ID, TARGET, measure, "fence_lo", "fence_hi")


def probability_histogram(
    incidents: DataFrame, model: Model, class_index: int = 1, bins: int = 30
) -> DataFrame:
    """Compute a histogram of one class's probability; class 1 is the second most frequent type."""
    scored_df = score(incidents, model).select(
        class_probability(class_index).alias("probability")
    )
    return histogram(scored_df, "probability", bins)

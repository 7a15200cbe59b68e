"""Reports on the training data. Each takes the cleaned table, in which every row is labelled."""

from pyspark.sql import DataFrame

from tocsin.operators.boxes import box_stats, find_outliers
from tocsin.operators.counting import (
    count_by,
    descending_order,
    most_frequent,
    value_percentages,
    sum_by,
)
from tocsin.operators.distributions import kernel_density
from tocsin.operators.grids import full_grid, wide_grid
from tocsin.operators.ranking import RANK, with_rank, top_k
from tocsin.schema import INCIDENT_ID, TARGET, TOTAL_CASUALTIES
from tocsin.sources.scratch import checkpoint_with_stats


def count_by_year(clean: DataFrame) -> DataFrame:
    """Count incidents per year, sorted by year and excluding null years."""
    return count_by(clean, "iyear").dropna().orderBy("iyear")


def count_by_month(clean: DataFrame) -> DataFrame:
    """Count incidents per calendar month across all years, sorted by month (0 means unknown)."""
    return count_by(clean, "imonth").dropna().orderBy("imonth")


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by incident count."""
    return most_frequent(clean, "country_txt", k)


def top_weapons(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` weapon types by incident count."""
    return most_frequent(clean, "weaptype1_txt", k)


def attack_type_share(clean: DataFrame) -> DataFrame:
    """Return each attack type's count and percentage for the pie chart."""
    return value_percentages(clean, TARGET)


def top_attack_types_by_casualties(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` attack types by total casualties (deaths plus injuries)."""
    totals_df = sum_by(clean, [TARGET], [TOTAL_CASUALTIES])
    return top_k(totals_df, descending_order(TOTAL_CASUALTIES, TARGET), k)


def casualties_by_region(clean: DataFrame) -> DataFrame:
    """Sum deaths and injuries per region, ranked by deaths in descending order."""
    totals_df = checkpoint_with_stats(
        sum_by(clean, ["region_txt"], ["nkill", "nwound"])
    )
    return with_rank(totals_df, descending_order("nkill", "region_txt")).orderBy(RANK)


def country_attack_crosstab(clean: DataFrame, *, wide: bool = False) -> DataFrame:
    """Count incidents by country and attack type for the heatmap; empty cells are 0."""
    build_grid = wide_grid if wide else full_grid
    return build_grid(
        count_by(clean, "country_txt", TARGET), "country_txt", TARGET, empty=0
    )


def casualty_box_by_attack_type(clean: DataFrame) -> DataFrame:
    """Compute box plot statistics of casualties per incident by attack type."""
    return box_stats(clean, TARGET, TOTAL_CASUALTIES)


def casualty_outliers(clean: DataFrame) -> DataFrame:
    """Return box plot outliers: incidents with casualties outside their attack type's fences."""
    outliers_df = find_outliers(clean, TARGET, TOTAL_CASUALTIES)
    return outliers_df.select(
        INCIDENT_ID, TARGET, TOTAL_CASUALTIES, "fence_lo", "fence_hi"
    )


def casualty_density_by_weapon(clean: DataFrame) -> DataFrame:
    """Compute kernel density estimates of casualties by weapon type for the violin plot."""
    return kernel_density(clean, "weaptype1_txt", TOTAL_CASUALTIES)


def casualty_box_by_weapon(clean: DataFrame) -> DataFrame:
    """Compute box plot statistics of casualties by weapon type to overlay on the violin plot."""
    return box_stats(clean, "weaptype1_txt", TOTAL_CASUALTIES)

"""Trends in counts over time. Rows with a null in any column used are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.sql_text import double, quoted
from tocsin.operators.counting import count_by
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import checkpoint, checkpoint_with_stats


def yearly_shares(df: DataFrame, group_col: str, year_col: str, key: str) -> DataFrame:
    """Return each key's count ``n``, ``share`` and ``previous_share`` per group and year.

    The previous share is 0 if the group had only other keys in the previous year, and null if it
    had no rows that year.
    """
    counts = checkpoint_with_stats(count_by(df, group_col, year_col, key).dropna())
    totals = counts.rows.groupBy(group_col, year_col).agg(F.sum("n").alias("total"))

    def lag_one_year(yearly_df: DataFrame, metric_col: str) -> DataFrame:
        shifted = yearly_df.withColumn(year_col, F.try_add(year_col, F.lit(1)))
        return shifted.withColumnRenamed(metric_col, f"previous_{metric_col}")

    yoy_totals = totals.join(
        lag_one_year(totals, "total"), [group_col, year_col], "left"
    )
    yoy_counts = counts.rows.join(
        lag_one_year(counts.rows, "n"), [group_col, year_col, key], "left"
    )
    return lookup(
        yoy_counts, yoy_totals, [group_col, year_col], max_bytes=counts.n_bytes
    ).select(
        group_col,
        year_col,
        key,
        "n",
        F.expr("n / total AS share"),
        F.expr("nvl(previous_n, 0) / previous_total AS previous_share"),
    )


def yearly_trend(df: DataFrame, group_col: str, year_col: str) -> DataFrame:
    """Return each group's ``n``, least-squares ``slope`` of yearly counts, and peak year.

    Every year that occurs in any group is a data point in every series. Years in which a group has
    no rows add nothing to the slope's numerator, so those zero counts are never generated.
    """
    counts = checkpoint(count_by(df, group_col, F.col(year_col).alias("year")).dropna())
    years = counts.select("year").distinct()
    mean_year, sum_sq = years.selectExpr(
        "avg(year)", "var_pop(year) * count(*)"
    ).first()
    slope = F.try_divide(
        F.sum((F.col("year") - F.lit(mean_year)) * F.col("n")), F.lit(sum_sq)
    )
    return counts.groupBy(group_col).agg(
        F.expr("sum(n) AS n"),
        F.round(slope.cast("double"), 6).alias("slope"),
        F.expr("min_by(year, struct(-n, year)) AS peak_year"),
        F.expr("max(n) AS peak_n"),
    )


def weekly_surges(
    counts: DataFrame, group_col: str, min_count: int, factor: float, weeks: int
) -> DataFrame:
    """Return weeks where ``n`` is at least ``min_count`` and exceeds ``factor * baseline``.

    ``counts`` has one row per observed group and ``week_start``, so the number of weeks bounds each
    window partition. The baseline is the mean of the preceding ``weeks`` weeks, with missing weeks
    counted as 0. The first ``weeks`` weeks of the whole table lack a full baseline and are skipped.
    """
    window = Window.partitionBy(group_col).orderBy(F.unix_date("week_start"))
    trailing_count = F.zeroifnull(F.sum("n").over(window.rangeBetween(-7 * weeks, -1)))
    first_eligible_week = counts.agg(
        F.date_add(F.min("week_start"), 7 * weeks)
    ).scalar()
    return (
        counts.withColumn("earlier", trailing_count)
        .filter(F.col("week_start") >= first_eligible_week)
        .filter(f"n >= {min_count} AND n * {weeks} > {double(factor)} * earlier")
        .selectExpr(
            quoted(group_col), "week_start", "n", f"earlier / {weeks} AS baseline"
        )
    )

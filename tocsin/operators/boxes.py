"""Exact box plot statistics for groups of any size.

Rows are first aggregated to a count per group and value. Quartiles come from the cumulative sum of
those counts, so no task has to hold all of a group's values, as it would with ``percentile``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted
from tocsin.operators.counting import row_count
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import N_BEFORE, running_total
from tocsin.sources.scratch import Measured, checkpoint_with_stats

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, key: str, value_col: str) -> Measured:
    """Return the count ``n`` per ``key`` and ``value``, excluding rows where either is null."""
    grouped = df.groupBy(key, F.col(value_col).cast("double").alias("value"))
    # Filter after aggregating to avoid evaluating the value expression twice.
    counts = grouped.agg(row_count(df, f"{quoted(value_col)} IS NOT NULL"))
    return checkpoint_with_stats(counts.filter(F.isnotnull(key)).filter("n > 0"))


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, key: str, counts: Measured
) -> DataFrame:
    """Join per-group statistics derived from ``counts``, using its size as an upper bound."""
    return lookup(df, stats_df, [key], max_bytes=2 * counts.n_bytes)


def compute_fences(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``fence_lo`` and ``fence_hi`` per group. Values strictly outside them are outliers."""
    return _compute_quartiles_and_fences(value_counts(df, key, value_col), key).select(
        key, "fence_lo", "fence_hi"
    )


def box_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``n``, ``q1``, ``median``, ``q3``, both whiskers and ``n_outliers`` per group.

    Quartiles interpolate linearly between the sorted values. A whisker is the most extreme value
    within its fence, but never lies inside the box.
    """
    counts = value_counts(df, key, value_col)
    return (
        join_group_stats(
            counts.rows, _compute_quartiles_and_fences(counts, key), key, counts
        )
        .groupBy(key)
        .agg(
            F.expr("sum(n) AS n"),
            *(F.expr(f"max({name}) AS {name}") for name in _QUARTILES),
            F.expr(
                "least(min(IF(value >= fence_lo, value, NULL)), max(q1)) AS whisker_lo"
            ),
            F.expr(
                "greatest(max(IF(value <= fence_hi, value, NULL)), max(q3)) AS whisker_hi"
            ),
            F.expr("sum(IF(value < fence_lo OR value > fence_hi, n, 0)) AS n_outliers"),
        )
    )


def find_outliers(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the rows whose value lies outside their group's fences, with both fences added."""
    counts = value_counts(df, key, value_col)
    fences = _compute_quartiles_and_fences(counts, key).select(
        key, "fence_lo", "fence_hi"
    )
    with_fences = join_group_stats(df, fences, key, counts)
    return with_fences.filter(
        ~F.col(value_col).between(F.col("fence_lo"), F.col("fence_hi"))
    )


def _compute_quartiles_and_fences(counts: Measured, key: str) -> DataFrame:
    group_sizes = counts.rows.groupBy(key).agg(F.sum("n").alias("size"))
    cumulative_counts = running_total(counts, ["value"], F.col("n"), by=[key])
    return (
        join_group_stats(cumulative_counts, group_sizes, key, counts)
        .groupBy(key)
        .agg(
            *(_quantile(fraction).alias(name) for name, fraction in _QUARTILES.items())
        )
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS fence_lo",
            f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS fence_hi",
        )
    )


def _quantile(fraction: float) -> Column:
    """Interpolate between the two values on either side of position ``(size - 1) * fraction``."""
    position = f"(size - 1) * {fraction}D"
    lower = f"max(IF({N_BEFORE} <= floor({position}), value, NULL))"
    upper = f"max(IF({N_BEFORE} <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )

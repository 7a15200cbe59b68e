"""Sketch-based summaries with fixed memory per group, for when a full count is too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.counting import count_by
from tocsin.sources.scratch import checkpoint

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A single task merges a group's sketches, one per scan task, so cap the number of scan tasks.
_MAX_SCANNING_TASKS = 10_000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact count ``n`` and one column per named approximate quantile for each group.

    Each estimate is a value from the group whose rank is off by at most ``rank_error * n``.
    """
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        df.coalesce(_MAX_SCANNING_TASKS)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            *keys,
            "n",
            *(F.get("estimates", i).alias(q) for i, q in enumerate(quantiles)),
        )
    )


def approx_distinct_by_period(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_values`` and ``n_values_to_date`` per ``feature`` and period.

    Distinct counts are estimated with one HyperLogLog sketch per period and column. Cumulative
    counts come from unions of those sketches, so the input is scanned only once.
    """
    # Hash the values first because the sketch would skip empty strings.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(name), _HLL_PRECISION).alias(name)
        for name in columns
    ]
    cumulative_window = Window.partitionBy("feature").orderBy(period_col)
    return (
        df.coalesce(_MAX_SCANNING_TASKS)
        .groupBy(period_col)
        .agg(F.count("*").alias("n_rows"), *sketches)
        .unpivot([period_col, "n_rows"], list(columns), "feature", "sketch")
        .select(
            "feature",
            period_col,
            "n_rows",
            F.hll_sketch_estimate("sketch").alias("n_values"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("n_values_to_date"),
        )
    )


def frequent_values(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return the non-null key combinations that account for at least ``min_share`` of the rows.

    The first scan keeps ``2 / min_share`` counters per task and yields candidates with no false
    negatives. The second scan counts only those candidates, so the long tail is never shuffled,
    and ``n`` and ``n_total`` are exact.
    """
    fingerprint = F.xxhash64(*keys)
    fingerprints = df.select(fingerprint.alias("fingerprint")).coalesce(
        _MAX_SCANNING_TASKS
    )
    (candidates,) = fingerprints.freqItems(["fingerprint"], min_share / 2).first()
    candidates_sql = ", ".join(["NULL", *(f"{candidate}L" for candidate in candidates)])
    # Non-candidate rows collapse into one null-key group, which counts only towards the total.
    is_candidate = F.expr(f"_fingerprint IN ({candidates_sql})")
    masked_keys = [F.when(is_candidate, F.col(key)).alias(key) for key in keys]
    counts = checkpoint(
        count_by(df.withColumn("_fingerprint", fingerprint), *masked_keys)
    )
    return (
        counts.withColumn("n_total", counts.agg(F.sum("n")).scalar())
        .dropna(subset=list(keys))
        .filter(F.col("n") >= min_share * F.col("n_total"))
    )

"""Counts, sums and shares per group, using map-side partial aggregation before the shuffle.

Ties are broken by the key in code point order, with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import RANK, with_rank, top_k, top_k_per_group
from tocsin.sources.scratch import checkpoint, checkpoint_with_stats

# Column holding the number of input rows that each pre-aggregated row represents.
WEIGHT = "_rows"


def pre_aggregate(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], summed: Sequence[str] = ()
) -> list[DataFrame]:
    """Compute row counts and sums of the ``summed`` columns for each grouping set in one scan.

    :func:`count_by` gives the same result on a pre-aggregated DataFrame as on the original rows,
    so multiple reports can share the scan.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    is_grouped = F.array(*(F.grouping(key) == 0 for key in keys)).alias("_is_grouped")
    aggregated = checkpoint(
        df.groupingSets(grouping_sets, *keys).agg(
            is_grouped, F.count("*").alias(WEIGHT), *_sums(summed)
        )
    )

    def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
        in_grouping_set = F.col("_is_grouped") == F.lit(
            [key in grouping_set for key in keys]
        )
        return aggregated.filter(in_grouping_set).select(*grouping_set, *summed, WEIGHT)

    return [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def row_count(df: DataFrame, condition: str = "true") -> Column:
    """Build the aggregate ``n``, which counts a group's original rows matching a SQL condition."""
    if WEIGHT in df.columns:
        return F.expr(f"sum(IF({condition}, {WEIGHT}, 0L)) AS n")
    return F.expr(f"count_if({condition}) AS n")


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count ``n`` for each combination of keys. Nulls form their own group."""
    return df.groupBy(*keys).agg(row_count(df))


def sum_by(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` per group, preserving their column names."""
    return df.groupBy(*keys).agg(*_sums(value_cols))


def count_and_sum_by(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` and the sums of ``value_cols`` per group."""
    return df.groupBy(*keys).agg(row_count(df), *_sums(value_cols))


def descending_order(value_col: str, key: str) -> list[Column]:
    """Return the package-wide ranking order: value descending, then key ascending, nulls last."""
    return [F.desc(value_col), F.asc_nulls_last(key)]


def most_frequent(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column with their ``rank`` and count ``n``."""
    return top_k(count_by(df, key), descending_order("n", key), k)


def most_frequent_per_group(
    df: DataFrame, group_col: str, key: str, k: int
) -> DataFrame:
    """Return each non-null group's ``k`` most frequent values and their ``share`` of its rows."""
    counts = checkpoint_with_stats(count_by(df, group_col, key))
    totals = counts.rows.groupBy(group_col).agg(F.sum("n").alias("_total"))
    top_values = top_k_per_group(
        counts.rows, [group_col], descending_order("n", key), k
    )
    return lookup(top_values, totals, [group_col], max_bytes=counts.n_bytes).select(
        group_col, RANK, key, "n", F.expr("n / _total AS share")
    )


def value_percentages(df: DataFrame, key: str) -> DataFrame:
    """Return each value's count ``n``, ``percent`` of all rows (to one decimal) and ``rank``."""
    counts = checkpoint_with_stats(count_by(df, key))
    total = counts.rows.agg(F.sum("n")).scalar()
    # Use integer arithmetic so that exact halves always round up.
    percent = F.expr("((2000 * n + _total) div (2 * _total)) / 10D AS percent")
    return (
        with_rank(counts, descending_order("n", key))
        .withColumn("_total", total)
        .select(key, "n", percent, RANK)
        .orderBy(RANK)
    )


def rollup(
    df: DataFrame, levels: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count and sum at every ``depth`` of a hierarchy, from 0 (grand total) to the last level.

    Rows are aggregated at the finest grain first, so only the aggregates are expanded per depth.
    """
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    return (
        count_and_sum_by(df, levels, value_cols)
        .rollup(*levels)
        .agg(depth.alias("depth"), *_sums(["n", *value_cols]))
        .select("depth", *levels, "n", *value_cols)
    )


def _sums(value_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in value_cols]

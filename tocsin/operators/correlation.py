"""Correlation matrices with pairwise deletion of missing values.

A matrix has one row per ordered column pair: ``col_a``, ``col_b``, the count ``n`` of rows where
both are non-null, and ``corr``, which is null if either column is constant in those rows. Values
are scaled by a power of two before squaring, so results are correct for doubles of any magnitude.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.magnitude import scale_factor_sql
from tocsin.functions.sql_text import quoted
from tocsin.operators.counting import count_by, sum_by
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import N_BEFORE, running_total
from tocsin.sources.scratch import checkpoint, checkpoint_with_stats


def compute_pairwise_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, range and moments of each pair of numeric columns in one pass.

    Each pair is further grouped by the scale factors of its two values. The result has a bounded
    number of rows, so it can be used as streaming aggregation state.
    """
    scales = {f"unit_{axis}": F.expr(scale_factor_sql(axis)) for axis in "xy"}
    agg_exprs = ["count(*) AS n", "covar_pop(x / unit_x, y / unit_y) AS xy"]
    for axis in "xy":
        agg_exprs += [
            f"min({axis}) AS least_{axis}",
            f"max({axis}) AS most_{axis}",
            f"avg({axis} / unit_{axis}) AS mean_{axis}",
            f"var_pop({axis} / unit_{axis}) AS {axis}{axis}",
        ]
    return (
        _explode_column_pairs(rows, columns)
        .withColumns(scales)
        .groupBy("pair", *scales)
        .agg(*map(F.expr, agg_exprs))
    )


def matrix_from_moments(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the full symmetric matrix from the result of :func:`compute_pairwise_moments`.

    Each pair's partial moments are converted to the scale of its largest absolute value and pooled.
    A constant column gets zero variance, regardless of rounding error from merging partial sums.
    """
    window = Window.partitionBy("pair")
    agg_exprs = [
        "sum(n) AS n",
        "sum(n * (xy * ratio_x * ratio_y + shift_x * shift_y)) AS xy",
    ]
    for axis in "xy":
        max_abs = F.max(F.greatest(F.abs(f"least_{axis}"), F.abs(f"most_{axis}"))).over(
            window
        )
        mean = F.expr(f"mean_{axis} * ratio_{axis}")
        pooled_mean = F.sum(F.col("n") * mean).over(window) / F.sum("n").over(window)
        moments = (
            moments.withColumn("largest", max_abs)
            .withColumn(
                f"ratio_{axis}", F.expr(f"unit_{axis} / {scale_factor_sql('largest')}")
            )
            .withColumn(f"shift_{axis}", mean - pooled_mean)
        )
        sum_sq = f"sum(n * ({axis}{axis} * ratio_{axis} * ratio_{axis} + pow(shift_{axis}, 2)))"
        agg_exprs.append(
            f"IF(min(least_{axis}) < max(most_{axis}), {sum_sq}, 0D) AS {axis}{axis}"
        )
    return _build_correlation_matrix(
        moments.groupBy("pair").agg(*map(F.expr, agg_exprs)), columns
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of columns.

    Count data repeats heavily, so rows are aggregated to distinct combinations before pairing.
    """
    pairs = _explode_column_pairs(count_by(rows, *columns), columns, "n")
    # Scale very large values down by 2^100 before summing to avoid overflow.
    agg_exprs = (
        f"""named_struct('unit', {scale_factor_sql(f"max(abs({axis}))")}, 'mean', IF(
            max(abs({axis})) < 1e200D,
            sum(n * {axis}) / sum(n),
            sum(n * ({axis} / pow(2, 100))) / sum(n) * pow(2, 100))) AS of_{axis}"""
        for axis in "xy"
    )
    pair_stats = pairs.groupBy("pair").agg(*map(F.expr, agg_exprs))
    centred = _join_pair_stats(pairs, pair_stats).selectExpr(
        "pair",
        "n",
        *(
            f"{a} / of_{a}.unit - of_{a}.mean / of_{a}.unit AS centred_{a}"
            for a in "xy"
        ),
    )
    return _build_correlation_matrix(_weighted_moments(centred), columns)


def rank_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Spearman correlation of every pair of columns, using average ranks for ties.

    Ranks depend on which rows remain after pairwise deletion, so they are computed per pair. They
    are derived from distinct value counts; the input rows are scanned once and never sorted.
    """
    counts = count_by(rows, *columns)
    joint_counts = checkpoint(
        sum_by(_explode_column_pairs(counts, columns, "n"), ["pair", "x", "y"], ["n"])
    )
    unpivoted = joint_counts.unpivot(["pair", "n"], ["x", "y"], "axis", "value")
    marginals = checkpoint_with_stats(
        sum_by(unpivoted, ["pair", "axis", "value"], ["n"])
    )
    cumulative = running_total(marginals, ["value"], F.col("n"), by=["pair", "axis"])
    sizes = joint_counts.groupBy("pair").agg(F.sum("n").alias("size"))
    ranks = _join_pair_stats(cumulative, sizes).selectExpr(
        "*", f"{N_BEFORE} + (n - size) / 2 AS rank"
    )
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis).selectExpr(
            "pair", f"value AS {axis}", f"rank AS centred_{axis}"
        )
        joint_counts = lookup(
            joint_counts, axis_ranks, ["pair", axis], max_bytes=marginals.n_bytes
        )
    return _build_correlation_matrix(_weighted_moments(joint_counts), columns)


def _build_correlation_matrix(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = list(combinations_with_replacement(columns, 2))
    name_a, name_b = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    all_pairs = moments.sparkSession.range(0, len(pairs), 1, 1).select(
        F.expr("int(id) AS pair"), F.expr("0L AS n"), F.expr("double(NULL) AS corr")
    )
    correlations = moments.selectExpr(
        "pair", "n", "try_divide(xy, sqrt(xx) * sqrt(yy)) AS corr"
    )
    return (
        sum_by(correlations.union(all_pairs), ["pair"], ["n", "corr"])
        .withColumns({"a": name_a, "b": name_b})
        .selectExpr(
            """inline(array_distinct(array(
                struct(a AS col_a, b AS col_b), struct(b AS col_a, a AS col_b))))""",
            "n",
            """CASE WHEN corr IS NULL OR isnan(corr) THEN corr WHEN a = b THEN 1D
                ELSE greatest(-1D, least(corr, 1D)) END AS corr""",
        )
    )


def _join_pair_stats(rows: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast join the statistics, which have one row per column pair at any input size."""
    return rows.join(F.broadcast(stats_df), "pair")


def _weighted_moments(centred: DataFrame) -> DataFrame:
    def sum_of_squares_sql(column: str) -> str:
        return f"IF(min({column}) < max({column}), sum(n * {column} * {column}), 0D)"

    return centred.groupBy("pair").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * centred_x * centred_y) AS xy"),
        F.expr(f"{sum_of_squares_sql('centred_x')} AS xx"),
        F.expr(f"{sum_of_squares_sql('centred_y')} AS yy"),
    )


def _explode_column_pairs(
    rows: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Explode each row into ``(pair, x, y)`` per indexed column pair, dropping pairs with nulls."""
    pairs = list(combinations_with_replacement(map(quoted, columns), 2))
    stack_args = ", ".join(
        f"{i}, double({a}), double({b})" for i, (a, b) in enumerate(pairs)
    )
    stacked = rows.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)", *extra_cols
    )
    return stacked.filter("x IS NOT NULL AND y IS NOT NULL")

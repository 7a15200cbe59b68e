"""Distributions of numeric columns: kernel density estimates and histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import double
from tocsin.operators.boxes import join_group_stats, value_counts
from tocsin.operators.counting import sum_by
from tocsin.sources.scratch import materialise

# Densities below this threshold are noise from the far tails of the kernels and are set to 0.
_NEGLIGIBLE_DENSITY = 1e-100


def kernel_density(
    df: DataFrame, key: str, value_col: str, *, grid: int = 100, cut: float = 2.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group: ``grid_idx``, ``x`` and ``density``.

    The bandwidth follows Scott's rule. The ``grid`` points are evenly spaced and extend ``cut``
    bandwidths beyond the minimum and maximum. Groups with a single distinct value are omitted. Each
    distinct value is evaluated once and weighted by its count.
    """
    if grid < 2:
        raise ValueError(f"A curve needs at least two grid points, not {grid}")
    counts = value_counts(df, key, value_col)
    means = counts.rows.groupBy(key).agg(F.expr("sum(n * value) / sum(n) AS mean"))
    group_stats = (
        join_group_stats(counts.rows, means, key, counts)
        .groupBy(key)
        .agg(
            F.expr("sum(n) AS size"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS most"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))"
                " * pow(sum(n), -0.2D) AS bandwidth"
            ),
        )
        .filter("least < most AND bandwidth > 0")
    )
    padding = f"{double(cut)} * bandwidth"
    step = f"((most + {padding}) - (least - {padding})) / {grid - 1}"
    kernel = "exp(-pow((x - value) / bandwidth, 2) / 2)"
    return (
        join_group_stats(counts.rows, group_stats, key, counts)
        .filter("bandwidth IS NOT NULL")
        .withColumn("grid_idx", F.expr(f"explode(sequence(0, {grid - 1}))"))
        .withColumn("x", F.expr(f"least - {padding} + grid_idx * ({step})"))
        .groupBy(key, "grid_idx")
        .agg(
            F.expr("max(x) AS x"),
            F.expr(
                f"sum(n * {kernel}) / max(size * bandwidth * sqrt(2 * pi())) AS density"
            ),
        )
        .withColumn(
            "density",
            F.expr(f"IF(density < {double(_NEGLIGIBLE_DENSITY)}, 0D, density)"),
        )
    )


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Count values in equal-width bins from minimum to maximum: ``bin``, ``lo``, ``hi``, ``n``.

    Empty bins are included, and only the last bin includes its upper edge. If all values are
    equal, the range is that value plus and minus 0.5; without values it is 0 to 1. The column is
    materialised because it is read twice, for the range and then for the counts.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    values = materialise(
        df.select(F.col(value_col).cast("double").alias("value"))
    ).dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        min_value, max_value = 0.0, 1.0
    elif min_value == max_value:
        min_value, max_value = min_value - 0.5, max_value + 0.5
    start = double(min_value)
    width = double((max_value - min_value) / bins)

    def bin_edge_sql(index: str) -> str:
        return (
            f"IF({index} = {bins}, {double(max_value)}, {start} + ({index}) * {width})"
        )

    # Floating-point division can put a boundary value one bin off, so correct it against the edges.
    estimated_bin = f"least(int((value - {start}) / {width}), {bins - 1})"
    too_high = f"value < {bin_edge_sql('guess')}"
    too_low = f"guess < {bins - 1} AND value >= {bin_edge_sql('guess + 1')}"
    binned = values.selectExpr("value", f"{estimated_bin} AS guess").selectExpr(
        f"guess - int({too_high}) + int({too_low}) AS bin", "1L AS n"
    )
    all_bins = df.sparkSession.range(0, bins, 1, 1).selectExpr(
        "int(id) AS bin", "0L AS n"
    )
    return (
        sum_by(binned.union(all_bins), ["bin"], ["n"])
        .selectExpr(
            "bin",
            f"{bin_edge_sql('bin')} AS lo",
            f"{bin_edge_sql('bin + 1')} AS hi",
            "n",
        )
        .orderBy("bin")
    )

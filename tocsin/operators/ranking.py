"""Ranks and running totals that never sort a large group in one task.

Every ``order`` must uniquely order the rows within a group, so that results are deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin import settings
from tocsin.sources.scratch import Measured, checkpoint

Order = Sequence[Column | str]

RANK = "rank"
N_BEFORE = "n_before"


def running_total(
    table: Measured, order: Order, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_before``: the sum of the integer ``weight`` over preceding rows in the same group.

    A table that fits in one task uses a plain window. A larger one is range-partitioned into
    roughly equal parts, which splits large groups. Running totals are computed per partition and
    then offset by the group's totals in the preceding partitions.
    """
    spark = table.rows.sparkSession
    n_ranges = math.ceil(table.n_rows / settings.rows_per_task(spark))
    if n_ranges <= 1:
        return table.rows.withColumn(N_BEFORE, _sum_preceding(weight, by, order))

    # Range boundaries are resampled on every execution, so checkpoint the partitions before reuse.
    n_ranges = max(n_ranges, spark.sparkContext.defaultParallelism)
    window_keys = ["_range", *by]
    partitioned = checkpoint(
        table.rows.repartitionByRange(n_ranges, *by, *order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(n_ranges, "_range")
        .withColumn(N_BEFORE, _sum_preceding(weight, window_keys, order))
    )
    # Only a range's first group can start in an earlier range, so each has at most one offset.
    offsets = (
        partitioned.groupBy(window_keys)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_offset", _sum_preceding(F.col("_weight"), by, ["_range"]))
        .filter("_offset <> 0")
        .select(F.struct(*window_keys).alias("_piece"), "_offset")
    )
    return (
        partitioned.join(
            F.broadcast(offsets), F.struct(*window_keys) == F.col("_piece"), "left"
        )
        .withColumn(N_BEFORE, F.expr(f"{N_BEFORE} + nvl(_offset, 0)"))
        .drop("_range", "_piece", "_offset")
    )


def with_rank(table: Measured, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, to every row."""
    cumulative_counts = running_total(table, order, F.lit(1), by)
    return cumulative_counts.withColumn(RANK, F.expr(f"int({N_BEFORE} + 1)")).drop(
        N_BEFORE
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` first. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias(RANK), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, but only for small ``k``.
    For larger ``k``, a first pass over salted subgroups has the same effect.
    """

    def filter_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(RANK, row_number).filter(F.col(RANK) <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        df = filter_top_k(df, *by, F.pmod(F.xxhash64(*df.columns), F.lit(n_partitions)))
    return filter_top_k(df, *by)


def _sum_preceding(weight: Column, by: Sequence[str], order: Order) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight

"""Lookup joins that use broadcasting or salting to handle any table size or key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin import settings
from tocsin.functions.sql_text import unique_column_name
from tocsin.sources.scratch import Measured, checkpoint, checkpoint_with_stats

# Cap on hot keys with their own salt count. If reached, other keys use the lowest listed count.
_LISTED_KEYS = 10_000


def lookup(
    df: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    *,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` on ``keys``; ``how`` is left, inner, semi or anti.

    The table is broadcast if it fits the broadcast threshold, which avoids shuffling ``df``.
    ``max_bytes`` is a known upper bound on its size; if that is missing or above the threshold,
    the table is measured. A table too large to broadcast is joined with hot keys salted.
    """
    keys = list(keys)
    broadcast_threshold = settings.broadcast_bytes(df.sparkSession)
    if isinstance(table, DataFrame):
        if max_bytes is not None and max_bytes <= broadcast_threshold:
            return df.join(F.broadcast(table), keys, how)
        table = checkpoint_with_stats(table)
    if table.n_bytes <= broadcast_threshold:
        return df.join(F.broadcast(table.rows), keys, how)
    return salted_join(df, table, keys, how)


def salted_join(
    df: DataFrame, table: Measured, keys: list[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each key across as many tasks as its row count requires.

    The salt is derived from a row's input partition ID. Unlike a random salt it is stable across
    task retries, and unlike a row hash it also distributes duplicate rows.
    """
    spark, lookup_df = df.sparkSession, table.rows
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts_col, salt_col = (
        unique_column_name(n, df.columns + lookup_df.columns)
        for n in ("_spread", "_salt")
    )
    if df.isStreaming:
        # A stream's key counts are unknown in advance, so treat every key as a hot key.
        default_salts = n_partitions
        df, lookup_df = (
            side.withColumn(n_salts_col, F.lit(default_salts))
            for side in (df, lookup_df)
        )
    else:
        hot_keys, default_salts = _compute_salt_counts(df, keys, n_salts_col)
        df, lookup_df = (
            side.join(F.broadcast(hot_keys), keys, "left") for side in (df, lookup_df)
        )
    n_salts = f"nvl({n_salts_col}, {default_salts})"
    salted = df.withColumn(salt_col, F.expr(f"pmod(spark_partition_id(), {n_salts})"))
    replicated = lookup_df.withColumn(
        salt_col, F.expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    # A shuffle hash join avoids sorting, but its build side cannot spill to disk.
    fits_in_memory = (
        table.n_bytes * default_salts / n_partitions <= settings.broadcast_bytes(spark)
    )
    replicated = replicated.drop(n_salts_col).hint(
        "shuffle_hash" if fits_in_memory else "merge"
    )
    return (
        salted.drop(n_salts_col).join(replicated, [*keys, salt_col], how).drop(salt_col)
    )


def _compute_salt_counts(
    df: DataFrame, keys: list[str], n_salts_col: str
) -> tuple[DataFrame, int]:
    """Return the salt count for each hot key and the default salt count for all other keys."""
    tasks_needed = F.ceil(F.count("*") / settings.rows_per_task(df.sparkSession))
    salt_counts = df.groupBy(keys).agg(tasks_needed.cast("int").alias(n_salts_col))
    hot_keys = checkpoint(
        salt_counts.filter(f"{n_salts_col} > 1")
        .orderBy(F.desc(n_salts_col))
        .limit(_LISTED_KEYS)
    )
    [(n_hot_keys, min_salts)] = hot_keys.agg(F.count("*"), F.min(n_salts_col)).collect()
    return hot_keys, min_salts if n_hot_keys == _LISTED_KEYS else 1

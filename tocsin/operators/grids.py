"""Crosstabs in long format (one row per cell) and wide format (one column per value).

Both take pair counts (two key columns and ``n``), so batch and streaming jobs can share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import RANK, with_rank
from tocsin.sources.scratch import checkpoint, checkpoint_with_stats

# Maximum number of column keys inlined in a long grid's query plan; beyond this they are joined.
LISTED_COLUMNS = 1_000


def full_grid(
    counts: DataFrame, row_key: str, column_key: str, *, empty: int | None = None
) -> DataFrame:
    """Return one row per combination of row and column key, filling missing ``n`` with ``empty``.

    Pairs with a null key are dropped. There is no limit on the cardinality of either key.
    """
    counts = checkpoint(counts.dropna(subset=[row_key, column_key]))
    row_keys = counts.select(row_key).distinct()
    values = _collect_pivot_values(counts, column_key, LISTED_COLUMNS)
    if len(values) <= LISTED_COLUMNS:
        dtype = counts.schema[column_key].dataType.simpleString()
        cells = row_keys.withColumn(
            column_key, F.explode(F.lit(values).cast(f"array<{dtype}>"))
        )
    else:
        column_keys = checkpoint_with_stats(counts.select(column_key).distinct())
        positions = row_keys.withColumn(
            RANK, F.expr(f"explode(sequence(1, {column_keys.n_rows}))")
        )
        cells = lookup(positions, with_rank(column_keys, [column_key]), [RANK]).drop(
            RANK
        )
    return cells.join(counts, [row_key, column_key], "left").select(
        row_key, column_key, F.coalesce("n", F.lit(empty)).alias("n")
    )


def wide_grid(
    counts: DataFrame, row_key: str, column_key: str, *, empty: int | None = None
) -> DataFrame:
    """Return the cells of :func:`full_grid` pivoted on the column key, in ascending key order.

    Columns are named after their keys. Spark column names are case-insensitive, so duplicates get
    a numeric suffix, as in ``raid (2)``; an empty string is named ``(empty)``. The number of
    columns is limited only by the session's ``spark.sql.pivotMaxValues``.
    """
    counts = checkpoint(counts.dropna(subset=[row_key, column_key]))
    limit = int(counts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = _collect_pivot_values(counts, column_key, limit)
    if len(values) > limit:
        raise ValueError(
            f"{column_key} has over {limit} values; raise spark.sql.pivotMaxValues"
        )
    if not values:
        return counts.select(row_key)
    temp_cols = [f"_{i}" for i in range(len(values))]
    pivoted = (
        counts.groupBy(row_key)
        .pivot(column_key, values)
        .sum("n")
        .toDF(row_key, *temp_cols)
    )
    if empty is not None:
        pivoted = pivoted.fillna(empty, subset=temp_cols)
    return pivoted.toDF(*_unique_column_names([row_key, *values]))


def _collect_pivot_values(counts: DataFrame, column_key: str, limit: int) -> list:
    """Collect up to ``limit + 1`` sorted column keys, so callers can tell if there are too many."""
    keys = counts.select(column_key).distinct().orderBy(column_key).limit(limit + 1)
    return [key for (key,) in keys.collect()]


def _unique_column_names(labels: list) -> list[str]:
    names: dict[str, str] = {}
    for label in labels:
        name = base_name = str(label) or "(empty)"
        suffix = 1
        while name.lower() in names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        names[name.lower()] = name
    return list(names.values())

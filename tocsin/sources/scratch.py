"""Intermediate results stored in the cluster's shared checkpoint directory.

Results are not held in executor memory or on local disk, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tocsin import settings
from tocsin.functions.sql_text import quoted
from tocsin.sources.filesystem import Location, join_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Fixed size per row and per field in a hash table, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Temporary directories created in the current ``short_lived`` block, or None outside of one.
_TEMP_LOCATIONS: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None and not settings.is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tocsin-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so that downstream consumers do not each rescan the input."""
    if _TEMP_LOCATIONS.get() is not None:
        return materialise(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back; a compact :func:`checkpoint` for large results.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "spool")
    if (temp_locations := _TEMP_LOCATIONS.get()) is not None:
        temp_locations.append(Location(spark, location))
    df.write.parquet(location, partitionBy=list(partition_by) or None)
    return (
        spark.read.schema(df.schema).parquet(location).select(*map(quoted, df.columns))
    )


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete only the intermediate results created inside the block.

    Without this, a long-running stream would leak temporary files on every micro-batch.
    """
    temp_locations: list[Location] = []
    token = _TEMP_LOCATIONS.set(temp_locations)
    try:
        yield
    finally:
        _TEMP_LOCATIONS.reset(token)
        for location in temp_locations:
            location.remove()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size of a row of numeric, numeric array, string and binary columns."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"nvl(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"{_FIELD_BYTES}L * nvl(array_size({quoted(name)}), 0)")
    return F.expr(" + ".join(size_exprs))


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame with its exact row count and estimated in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Measured":
        """Compute size statistics for an already materialised DataFrame."""
        [(n_rows, n_bytes)] = df.agg(
            F.count("*"), F.sum(estimate_row_bytes(df))
        ).collect()
        return cls(df, n_rows, n_bytes or 0)


def checkpoint_with_stats(df: DataFrame) -> Measured:
    """Checkpoint ``df`` and compute size statistics that later steps can use to choose a plan."""
    return Measured.of(checkpoint(df))


def materialise_with_stats(df: DataFrame) -> Measured:
    """Materialise a large DataFrame as Parquet, collecting size statistics during the write."""
    observation = Observation()
    n_bytes = F.sum(estimate_row_bytes(df)).alias("n_bytes")
    materialised_df = materialise(
        df.observe(observation, F.count("*").alias("n_rows"), n_bytes)
    )
    return Measured(
        materialised_df, observation.get["n_rows"], observation.get["n_bytes"] or 0
    )

"""Library settings read from the Spark session configuration.

Size thresholds never affect results: above one, an operator switches to a more distributed plan.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tocsin.broadcastBytes"
ROWS_PER_TASK = "spark.tocsin.rowsPerTask"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table to broadcast instead of shuffle."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task processes for one key or sorted group."""
    return int(spark.conf.get(ROWS_PER_TASK, str(1_000_000)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

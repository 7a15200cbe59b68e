"""Deterministic hash-based splits.

A row's split depends only on a hash of its key and the seed. It is therefore stable across task
retries and file layout changes, and duplicates never end up in both train and test.

The key is ``incident_id``. Without that column the whole row is hashed, so identical rows count as
duplicates and share a split. The split ratio then holds for distinct rows, and can be far off
overall if one row is very frequent. Assign IDs if identical rows are separate incidents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted
from tocsin.schema import INCIDENT_ID

SPLIT = "split"
TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8
SEED = 42

_HASH_BUCKETS = 1_000_000


def with_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``train`` for about ``train_share`` of the rows and ``test`` for the rest."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = _hash_bucket(df, _HASH_BUCKETS, seed) < round(
        train_share * _HASH_BUCKETS
    )
    return df.withColumn(SPLIT, F.when(is_train, TRAIN).otherwise(TEST))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a DataFrame that has a ``split`` column."""
    return df.filter(F.col(SPLIT) == split_name)


def train_test_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test DataFrames."""
    split_df = with_split(df, train_share, seed)
    return filter_split(split_df, TRAIN).drop(SPLIT), filter_split(split_df, TEST).drop(
        SPLIT
    )


def with_fold(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from 0 to ``n_folds - 1``, assigning rows to folds of roughly equal size."""
    return df.withColumn("fold", _hash_bucket(df, n_folds, seed).cast("int"))


def _hash_bucket(df: DataFrame, n_buckets: int, seed: int) -> Column:
    """Hash the incident ID, or the whole row if there is no ID column, uniformly into buckets."""
    keys = (
        [INCIDENT_ID] if INCIDENT_ID in df.columns else sorted(map(quoted, df.columns))
    )
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_buckets))

"""Assembly and scaling of the model's 16 numeric features.

Features are added as plain double columns, leaving the input columns unchanged, so Spark can
prune, compile and export them like any other column.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import isolate_codegen
from tocsin.functions.magnitude import scale_factor_sql
from tocsin.functions.parsing import measure_or_zero_sql
from tocsin.functions.sql_text import double
from tocsin.model.vocabulary import (
    MODEL_NO,
    MODEL_NOS,
    Vocabulary,
    code_column,
    encode_with_unseen,
)
from tocsin.schema import CATEGORIES, DATE_FIELDS, FEATURES, MEASURES

# Feature column names, in slot order.
SLOTS = tuple(f"feature_{name}" for name in FEATURES)


@dataclass(frozen=True)
class Scaler:
    """Per-slot mean (``None`` for empty input) and sample standard deviation (0 if constant)."""

    means: tuple[float | None, ...]
    std_devs: tuple[float, ...]


def assemble_features(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the 16 ``feature_<name>`` columns to raw rows. Used for both training and scoring.

    Missing date fields and unparseable or negative measures become 0. Categorical values are
    encoded with their vocabulary codes.
    """
    if missing := set(FEATURES) - set(rows.columns):
        raise ValueError(
            f"The input lacks the feature columns {', '.join(sorted(missing))}"
        )
    exprs = [
        *numeric_features(),
        *(f"double({code_column(name)})" for name in CATEGORIES),
    ]
    feature_cols = {slot: F.expr(expr) for slot, expr in zip(SLOTS, exprs)}
    encoded_df = encode_with_unseen(rows, vocabulary)
    return encoded_df.withColumns(feature_cols).drop(*map(code_column, CATEGORIES))


def fit_scaler(rows: DataFrame, vocabulary: Vocabulary) -> Scaler:
    """Fit a scaler on the same raw rows that ``vocabulary`` was fitted on."""
    empty_scaler = Scaler((None,) * len(SLOTS), (0.0,) * len(SLOTS))
    return fit_scaler_per_model(rows, vocabulary).get(0, empty_scaler)


def fit_scaler_per_model(rows: DataFrame, vocabulary: Vocabulary) -> dict[int, Scaler]:
    """Fit a scaler for each model in ``vocabulary``.

    Only the nine numeric columns are scanned, each row once for all its ``model_nos``. Moments of
    the categorical codes are derived from the vocabulary counts, so the rows need no encoding.
    """
    row_models, vocab_models = (
        (MODEL_NOS, f"array({MODEL_NO})") if vocabulary.scope else ("array(0)",) * 2
    )
    numeric_stats_df = (
        rows.selectExpr(
            f"{row_models} AS models",
            f"array({', '.join(numeric_features())}) AS numbers",
        )
        .selectExpr("models", "posexplode_outer(numbers) AS (slot, value)")
        .withColumn("unit", F.expr(scale_factor_sql("value")))
        .groupBy("models", "slot", "unit")
        .agg(
            F.expr("count(*) AS n"),
            # Special-case constants: merging partial sums can give them a tiny non-zero variance.
            F.expr(
                "IF(min(value) < max(value), avg(value / unit), min(value) / unit) AS mean"
            ),
            F.expr(
                "IF(min(value) < max(value), var_pop(value / unit), 0D) AS variance"
            ),
        )
    )
    category_stats_df = (
        vocabulary.entries.filter(f"feature IN {CATEGORIES}")
        .withColumn("code", F.expr("double(code)"))
        .groupBy(
            F.expr(vocab_models),
            F.expr(f"array_position(array{FEATURES}, feature) - 1"),
        )
        .agg(
            F.expr("1D"),
            F.expr("sum(n)"),
            F.expr("sum(n * code) / sum(n)"),
            F.expr("(sum(n * code * code) - pow(sum(n * code), 2) / sum(n)) / sum(n)"),
        )
    )
    stats = defaultdict(lambda: [[] for _ in SLOTS])
    for row in sorted(numeric_stats_df.union(category_stats_df).collect()):
        for model_no in row.models:
            stats[model_no][row.slot].append(row)
    return {
        model_no: Scaler(*zip(*map(_pool_mean_and_std, slots)))
        for model_no, slots in stats.items()
    }


def _pool_mean_and_std(parts: Sequence[Row]) -> tuple[float, float]:
    """Combine differently scaled partial statistics into a mean and sample standard deviation."""
    unit = max((part.unit for part in parts if part.mean or part.variance), default=1.0)
    n = sum(part.n for part in parts)
    means = [part.mean * (part.unit / unit) for part in parts]
    mean = (
        means[0]
        + sum(part.n * (mean_i - means[0]) for part, mean_i in zip(parts, means)) / n
    )
    sum_of_squares = sum(
        part.n
        * ((math.sqrt(part.variance) * (part.unit / unit)) ** 2 + (mean_i - mean) ** 2)
        for part, mean_i in zip(parts, means)
    )
    return mean * unit, math.sqrt(sum_of_squares / max(n - 1, 1)) * unit


def scale_features(features_df: DataFrame, std_devs: Sequence[float]) -> DataFrame:
    """Divide each slot by its standard deviation, without centring. A constant slot becomes 0."""
    return features_df.withColumns(
        {
            slot: F.expr(f"{slot} / {double(std_dev)}" if std_dev else "0D")
            for slot, std_dev in zip(SLOTS, std_devs, strict=True)
        }
    )


def feature_vector() -> Column:
    """Combine the feature columns into one vector for use with any MLlib estimator."""
    return array_to_vector(F.array(*SLOTS))


def numeric_features() -> list[str]:
    """Return SQL expressions that convert the date fields and measures to model inputs."""
    return [
        *(f"nvl(try_cast({name} AS DOUBLE), 0D)" for name in DATE_FIELDS),
        *(isolate_codegen(measure_or_zero_sql(name)) for name in MEASURES),
    ]

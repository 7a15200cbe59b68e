"""Drift detection: unseen values, vocabulary changes and feature distribution shift.

Each function works on counts aggregated by feature and value, so the comparisons are not affected
by data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.parsing import measure_or_zero_sql
from tocsin.model.vocabulary import label_counts
from tocsin.operators.counting import count_by, sum_by
from tocsin.schema import CATEGORIES, DATE_FIELDS, FEATURES, MEASURES, UNKNOWN
from tocsin.sources.records import local_table


def unseen_value_rates(df: DataFrame, known_labels_df: DataFrame) -> DataFrame:
    """Return each categorical feature's unseen row and value counts and its top unseen value."""
    known_df = known_labels_df.selectExpr("feature", "label", "true AS known")
    rates_df = (
        label_counts(df, CATEGORIES)
        .join(known_df, ["feature", "label"], "left")
        .groupBy("feature")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE known IS NULL) AS n_unseen"),
            F.expr("count_if(known IS NULL) AS n_unseen_values"),
            F.expr(
                "min_by(label, struct(-n, label)) FILTER (WHERE known IS NULL) AS top_unseen"
            ),
        )
    )
    return _fill_missing_features(
        CATEGORIES, rates_df, ["n_rows", "n_unseen", "n_unseen_values"]
    ).selectExpr(
        "feature",
        "n_rows",
        "n_unseen",
        "try_divide(n_unseen, n_rows) AS unseen_share",
        "n_unseen_values",
        "top_unseen",
    )


def vocabulary_changes(
    old_entries_df: DataFrame, new_entries_df: DataFrame
) -> DataFrame:
    """Diff two vocabularies, marking each label's code as added, removed, moved or same."""
    old_df = old_entries_df.selectExpr("feature", "label", "int(code) AS old_code")
    new_df = new_entries_df.selectExpr("feature", "label", "int(code) AS new_code", "n")
    status_sql = """CASE
        WHEN old_code IS NULL THEN 'added'
        WHEN new_code IS NULL THEN 'removed'
        WHEN old_code = new_code THEN 'same'
        ELSE 'moved'
    END"""
    joined_df = old_df.join(new_df, ["feature", "label"], "full")
    return joined_df.fillna(0, subset="n").withColumn("status", F.expr(status_sql))


def feature_drift(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each feature's total variation ``distance`` between two datasets, after cleaning.

    It is 0 for identical distributions, 1 for disjoint ones, and null if either input is empty.
    """
    counts_df = _value_counts(train_df).selectExpr(
        "*", "n AS n_training", "0L AS n_current"
    )
    counts_df = counts_df.union(_value_counts(current_df).selectExpr("*", "0L", "n"))
    share_diff_sql = f"try_divide(n_training, {train_df.count()}L) - try_divide(n_current, {current_df.count()}L)"
    distances_df = (
        sum_by(counts_df, ["feature", "value"], ["n_training", "n_current"])
        .groupBy("feature")
        .agg(
            F.expr("count_if(n_training > 0) AS n_training_values"),
            F.expr("count_if(n_current > 0) AS n_current_values"),
            F.expr(f"sum(abs({share_diff_sql})) / 2 AS distance"),
        )
        .withColumn("distance", F.expr("IF(distance > 1, 1D, distance)"))
    )
    return _fill_missing_features(
        FEATURES, distances_df, ["n_training_values", "n_current_values"]
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return ``feature``, cleaned ``value`` and ``n``, cleaning each distinct raw value once."""
    raw_df = df.selectExpr(*(f"string({name}) AS {name}" for name in FEATURES))
    counts_df = count_by(
        raw_df.unpivot([], list(FEATURES), "feature", "entry"), "feature", "entry"
    )
    value_sql = f"""CASE
        WHEN feature IN {MEASURES} THEN string({measure_or_zero_sql("entry")})
        WHEN feature IN {DATE_FIELDS} THEN nvl(entry, '0')
        ELSE nvl(entry, '{UNKNOWN}')
    END"""
    return counts_df.selectExpr("feature", f"{value_sql} AS value", "n")


def _fill_missing_features(
    features: Sequence[str], df: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Return one row per feature, with ``count_cols`` set to 0 for features missing from ``df``."""
    names_df = local_table(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return names_df.join(df, "feature", "left").fillna(0, subset=count_cols)

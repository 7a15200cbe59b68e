"""Classification metrics for scored, labelled rows.

Labels are compared by name rather than code, so a class unseen in training counts as an error.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.model.classifier import (
    CONFIDENCE,
    PREDICTED,
    PROBABILITIES,
    decode_prediction,
)
from tocsin.operators.counting import count_by, sum_by
from tocsin.operators.ranking import RANK, top_k_per_group
from tocsin.schema import INCIDENT_ID, TARGET

ACTUAL = "actual_label"
IS_CORRECT = f"{PREDICTED} = string({TARGET})"

# Quantize probabilities to nine decimals so that floating-point noise does not break ties.
_SCORE_STEPS = 10**9
# Score band width in steps, chosen to bound both the size of a band and the number of bands.
_STEPS_PER_BAND = 2**15


def correct_predictions(scored_df: DataFrame) -> DataFrame:
    """Return the rows whose predicted label matches the actual label."""
    return scored_df.filter(IS_CORRECT)


def accuracy(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy``, overall or per group."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"), F.expr(f"count_if({IS_CORRECT}) AS n_correct")
    )
    return counts_df.withColumn("accuracy", F.try_divide("n_correct", "n"))


def accuracy_against_majority(
    scored_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Compute accuracy, the majority-class baseline and the count of rows outside ``classes``."""
    unknown_count = F.when(F.col(TARGET).isin(list(classes)), 0).otherwise(F.col("n"))
    return accuracy(scored_df, TARGET).agg(
        F.expr("nvl(sum(n), 0) AS n"),
        F.expr("nvl(sum(n_correct), 0) AS n_correct"),
        F.expr("sum(n_correct) / sum(n) AS accuracy"),
        F.expr("max(n) / sum(n) AS majority_share"),
        F.zeroifnull(F.sum(unknown_count)).alias("n_unknown_class"),
    )


def accuracy_breakdown(
    scored_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute accuracy over a cube of ``dimensions``, given as ``{name: column}``.

    ``scope`` concatenates the names of a row's grouping dimensions, or is ``all`` for the total.
    """
    columns = list(dimensions.values())
    scope_parts = [
        F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()
    ]
    return (
        accuracy(scored_df, *columns)
        .cube(*columns)
        .agg(
            F.concat_ws("_", *scope_parts).alias("scope"),
            F.expr("sum(n) AS n"),
            F.expr("sum(n_correct) AS n_correct"),
        )
        .select(
            F.expr("IF(scope = '', 'all', scope) AS scope"),
            *columns,
            "n",
            "n_correct",
            F.expr("n_correct / n AS accuracy"),
        )
    )


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return the count ``n`` of each (actual, predicted) pair and its actual-label ``share``."""
    counts_df = count_by(scored_df, F.col(TARGET).alias(ACTUAL), PREDICTED)
    # Each window partition has at most one row per model class.
    return counts_df.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(ACTUAL))
    )


def class_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for every actual or predicted label."""
    stacked_df = count_by(scored_df, TARGET, PREDICTED).selectExpr(f"""stack(2,
            {TARGET}, n, 0L, IF({IS_CORRECT}, n, 0L),
            {PREDICTED}, 0L, n, 0L
        ) AS (label, n_actual, n_predicted, n_correct)""")
    return sum_by(
        stacked_df, ["label"], ["n_actual", "n_predicted", "n_correct"]
    ).selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_actual) AS recall",
        "2 * n_correct / (n_actual + n_predicted) AS f1",
    )


def confidence_calibration(scored_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compute accuracy per confidence bin, and cumulatively for that bin and all higher ones."""
    bin_col = F.expr(f"least(int({CONFIDENCE} * {bins}), {bins - 1}) AS bin")
    per_bin_df = scored_df.groupBy(bin_col).agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({CONFIDENCE}) AS mean_confidence"),
        F.expr(f"count_if({IS_CORRECT}) AS n_correct"),
    )
    window_sql = "OVER (ORDER BY bin DESC)"
    return per_bin_df.selectExpr(
        "bin",
        "n",
        "mean_confidence",
        "n_correct / n AS accuracy",
        f"sum(n) {window_sql} AS n_at_least",
        f"sum(n_correct) {window_sql} / sum(n) {window_sql} AS accuracy_at_least",
    )


def class_roc_auc(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. Pairs are counted without being materialised, first within each score band
    and then across bands. No window partition exceeds 32,768 rows.
    """
    # posexplode_outer avoids evaluating the array a second time to check whether it is empty.
    exploded_df = scored_df.select(
        TARGET, F.posexplode_outer(PROBABILITIES).alias("class_index", "probability")
    )
    per_score_df = (
        exploded_df.withColumn(
            "positive", F.col(TARGET) == decode_prediction(classes, "class_index")
        )
        .groupBy("class_index", F.expr(f"{_quantize_sql('probability')} AS score"))
        .agg(
            F.expr("count_if(positive) AS hits"),
            F.expr("count_if(NOT positive) AS others"),
        )
        .selectExpr(
            "*", f"score div {_STEPS_PER_BAND} AS band", "0.5D * hits * others AS wins"
        )
    )
    per_band_df = _merge_score_ranges(per_score_df, ["class_index", "band"], "score")
    defaults_df = scored_df.sparkSession.range(0, len(classes), 1, 1).selectExpr(
        "int(id) AS class_index",
        "-1L AS band",
        "0L AS hits",
        "0L AS others",
        "0D AS wins",
    )
    return _merge_score_ranges(
        per_band_df.unionByName(defaults_df), ["class_index"], "band"
    ).select(
        "class_index",
        decode_prediction(classes, "class_index").alias("label"),
        F.expr("hits AS n_positive"),
        F.expr("others AS n_negative"),
        F.expr("try_divide(wins, double(hits) * others) AS auc"),
    )


def confident_mistakes(scored_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` distinct misclassified incidents by confidence for each actual label."""
    errors_df = scored_df.filter(f"NOT {IS_CORRECT}").selectExpr(
        f"{TARGET} AS {ACTUAL}",
        INCIDENT_ID,
        PREDICTED,
        f"{_quantize_sql(CONFIDENCE)} / {_SCORE_STEPS} AS {CONFIDENCE}",
    )
    top_df = top_k_per_group(
        errors_df.distinct(), [ACTUAL], [F.desc(CONFIDENCE), INCIDENT_ID], k
    )
    return top_df.select(ACTUAL, RANK, INCIDENT_ID, PREDICTED, CONFIDENCE)


def _quantize_sql(probability: str) -> str:
    return f"floor({probability} * {_SCORE_STEPS} + 0.5D)"


def _merge_score_ranges(
    ranges_df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges. Positives in a range outrank all negatives in lower ranges."""
    window = (
        Window.partitionBy(keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_negatives = F.sum("others").over(window) - F.col("others")
    wins_df = ranges_df.withColumn(
        "wins", F.col("wins") + F.expr("double(hits)") * lower_negatives
    )
    return sum_by(wins_df, keys, ["hits", "others", "wins"])

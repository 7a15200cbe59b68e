"""Feature ablation and per-prediction attribution, both using feature means as the baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import isolate_codegen, with_pushdown_barrier
from tocsin.functions.loops import for_each_index, for_each_row
from tocsin.functions.sql_text import double
from tocsin.model.classifier import (
    MARGINS,
    PREDICTED,
    PREDICTION,
    Model,
    decode_prediction,
    array_argmax,
    score,
    score_features,
)
from tocsin.model.evaluation import IS_CORRECT
from tocsin.model.features import SLOTS, assemble_features
from tocsin.operators.counting import sum_by
from tocsin.schema import FEATURES, TARGET
from tocsin.sources.scratch import materialise

_MEANS = [f"nvl(avg({slot}), 0D)" for slot in SLOTS]


def feature_ablation(labelled_df: DataFrame, model: Model) -> DataFrame:
    """Replace each feature in turn with its mean and measure changes in predictions and accuracy.

    Margins are linear in the features, so each ablation is an offset to the existing margins. It
    is computed only for rows where the offset could be large enough to change the prediction.
    """
    scored_df = score(labelled_df, model)
    [(n, n_correct, *means)] = scored_df.selectExpr(
        "count(*)", f"count_if({IS_CORRECT})", *_MEANS
    ).collect()
    weights = model.unscaled_coefficients()
    weight_ranges = _array_literal([max(coefs) - min(coefs) for coefs in zip(*weights)])

    def ablated_margin_sql(indexed_coefs: Sequence[str]) -> str:
        index, *coefs = indexed_coefs
        return f"get({MARGINS}, int({index})) - excess * get(array({', '.join(coefs)}), slot)"

    margins = for_each_row(
        [[i, *coefs] for i, coefs in enumerate(weights)], ablated_margin_sql
    )
    effects_df = (
        _with_runner_up(scored_df, model)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(_centred_feature_exprs(means))})) AS (slot, excess)",
        )
        .filter(f"abs(excess) * get({weight_ranges}, slot) >= 0.99D * lead")
        .selectExpr("slot", TARGET, PREDICTED, f"{margins} AS shifted")
        .withColumn(
            "ablated", decode_prediction(model.classes, array_argmax("shifted"))
        )
        .selectExpr(
            "slot",
            f"int(ablated <> {PREDICTED}) AS n_changed",
            f"int(ablated = {TARGET}) - int({IS_CORRECT}) AS gain",
        )
    )
    zeros_df = labelled_df.sparkSession.range(0, len(SLOTS), 1, 1).selectExpr(
        "int(id)", "0", "0"
    )
    return sum_by(effects_df.union(zeros_df), ["slot"], ["n_changed", "gain"]).select(
        "slot",
        F.get(F.lit(list(FEATURES)), "slot").alias("feature"),
        F.expr(f"{n}L AS n"),
        "n_changed",
        F.expr(f"try_divide({n_correct}L + gain, {n}L) AS accuracy"),
        F.expr(f"try_divide({n_correct}L, {n}L) AS base_accuracy"),
    )


def explain_predictions(df: DataFrame, model: Model, key: str) -> DataFrame:
    """Explain why the predicted class outranks ``runner_up_label`` for each distinct ``key``.

    ``lead`` is the difference between the two margins. A feature's contribution is the difference
    between its two weights times its mean-centred value. ``top_feature`` is the feature with the
    largest contribution, and ``top_contribution`` is that contribution.
    """
    assembled_df = assemble_features(df, model.vocabulary)
    features_df = materialise(assembled_df.select(key, *SLOTS).dropDuplicates([key]))
    [means] = features_df.selectExpr(*_MEANS).collect()
    weights_by_slot = map(_array_literal, zip(*model.unscaled_coefficients()))
    contributions = ", ".join(
        isolate_codegen(
            f"(get({weights}, {PREDICTION}) - get({weights}, runner_up)) * ({centred})"
        )
        for weights, centred in zip(weights_by_slot, _centred_feature_exprs(means))
    )
    return (
        _with_runner_up(score_features(features_df, model), model)
        .selectExpr("*", f"array({contributions}) AS parts")
        .select(
            key,
            PREDICTED,
            decode_prediction(model.classes, "runner_up").alias("runner_up_label"),
            "lead",
            F.get(F.lit(list(FEATURES)), array_argmax("parts")).alias("top_feature"),
            F.expr("array_max(parts) AS top_contribution"),
        )
    )


def _with_runner_up(scored_df: DataFrame, model: Model) -> DataFrame:
    """Add the second-ranked class (``runner_up``) and the top-two margin gap (``lead``)."""
    masked_margins = for_each_index(
        len(model.classes),
        lambda i: f"IF({PREDICTION} = {i}, NULL, get({MARGINS}, {i}))",
    )
    masked_df = scored_df.selectExpr("*", f"{masked_margins} AS rivals")
    lead_df = with_pushdown_barrier(
        masked_df, "lead", f"array_max({MARGINS}) - array_max(rivals)"
    )
    return lead_df.withColumn("runner_up", array_argmax("rivals"))


def _centred_feature_exprs(means: Sequence[float]) -> list[str]:
    """Return a SQL expression for the mean-centred value of each slot."""
    return [f"{slot} - {double(mean)}" for slot, mean in zip(SLOTS, means)]


def _array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(map(double, values))})"

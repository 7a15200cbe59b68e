"""Language identification by lowest cross-entropy under per-language character models.

Spark counts character n-grams over all labelled documents, without sampling. Models that are small
enough are broadcast, so identification is a single scan without a shuffle. Larger models are kept
as tables and scored with joins, giving the same results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted, unique_column_name
from tocsin.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    expand_runs,
    mix64,
    run_sums,
)
from tocsin.llm.gram_tables import NgramTables
from tocsin.llm.identity import text_digest
from tocsin.llm.kneser_ney import CharacterModel, character_ngrams, split_windows
from tocsin.llm.tasks import (
    Columns,
    with_text_annotations,
    flat_map_chunks,
    broadcast_model,
    sum_by_key,
    sanitise_text,
)
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured, materialise_with_stats

UNDETERMINED = "und"

# Hold out one in this many labelled texts for calibration; duplicates land in the same split.
_CALIBRATION_FOLDS = 8
# Calibration bins cross-entropies at this resolution and grid-searches the inverse temperature.
_STEPS_PER_BIT = 32
_INVERSE_TEMPERATURES = [2.0 ** (step / 2) for step in range(-6, 5)]
# The minimum number of holdout texts needed to estimate a language's median nonconformity score,
# and the multiple of that median up to which a text is never rejected.
_MIN_TRIALS, _USUAL_RANGE = 10, 1.2
# The margin for sampling noise, in bits per symbol, is this value divided by sqrt(text length).
_CHANCE_BITS = 3.0


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their rejection thresholds (``max_bits``).

    ``sharpness`` is the inverse temperature used to calibrate the posteriors.
    """

    languages: Sequence[str]
    models: Sequence[CharacterModel] | NgramTables
    max_bits: np.ndarray
    sharpness: float


class _EntropyScores(NamedTuple):
    """Each text's cross-entropy under each model, in bits per symbol, and its length in symbols.

    ``strangeness`` is the nonconformity score: the median cross-entropy of the text's windows,
    each scored under its best-fitting model. This makes it robust to quotations from other known
    languages and to a few outlier strings.
    """

    entropies: np.ndarray
    lengths: np.ndarray
    strangeness: np.ndarray


def fit_languages(
    docs: DataFrame, *, false_rejections: float = 0.001, max_grams: int = 1_000_000
) -> LanguageModels:
    """Fit language models on the ``text`` of all documents whose ``lang`` is not null.

    ``max_grams`` limits the broadcast size, not the model size: further n-grams are scored with
    joins. Duplicate rows are counted each time. Texts without letters contribute no n-grams.

    Scores and rejection thresholds are calibrated on a one-eighth holdout, using models fitted on
    the rest. Each language's threshold is the conformal quantile that rejects at most a fraction
    ``false_rejections`` of its own texts, or their highest nonconformity score if there are too
    few for that quantile, and is at least 20% above their median. With too few texts to estimate
    the median, it is at least the entropy of a uniform distribution over the language's alphabet.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitise_text()
    )
    schema = "lang string, gram long, n long, n_fit long"
    counts = materialise_with_stats(
        sum_by_key(
            labelled.withColumn("aside", is_holdout),
            _count_ngrams,
            schema,
            ["lang", "gram"],
        )
    )
    languages = sorted(
        row.lang for row in counts.rows.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModels([], [], np.empty(0), 1.0)

    calibration = _calibration_counts(
        labelled.filter(is_holdout),
        languages,
        _build_models(counts, languages, "n_fit", max_grams),
    )
    models = _build_models(counts, languages, "n", max_grams)
    uses_join = isinstance(models, NgramTables)
    uniform_bits = (
        models.guessing_bits if uses_join else [model.guessing_bits for model in models]
    )
    max_bits = [
        _rejection_threshold(
            calibration.filter(pc.field("lang") == language), bits, false_rejections
        )
        for language, bits in zip(languages, uniform_bits)
    ]
    losses = [
        calibration[f"loss_{i}"].to_numpy().sum()
        for i in range(len(_INVERSE_TEMPERATURES))
    ]
    inverse_temperature = (
        _INVERSE_TEMPERATURES[np.argmin(losses)] if len(calibration) else 1.0
    )
    return LanguageModels(languages, models, np.array(max_bits), inverse_temperature)


def identify_languages(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Predict each row's language from its full text alone, adding these columns:

    - ``lang_pred``: the language with the lowest cross-entropy, with ties broken by code point;
    - ``score``: the calibrated probability that it is correct among the fitted languages;
    - ``bits_per_char``: the cross-entropy under the predicted language;
    - ``rejected``: whether most of the text fits none of the fitted languages, allowing for
      sampling noise at its length. A mixture of fitted languages is not rejected.

    Null texts, texts without letters, and all texts if no language was fitted, are labelled
    ``und`` and rejected, with score 0 and a null cross-entropy.
    """
    schema = "lang_pred string, score double, bits_per_char double, rejected boolean"
    if isinstance(fitted.models, NgramTables):
        return _identify_by_join(docs, fitted, schema)
    broadcast = broadcast_model(docs.sparkSession, fitted)
    return with_text_annotations(
        docs, lambda texts: _identify_batch(texts, broadcast.value), schema
    )


def _identify_by_join(
    docs: DataFrame, fitted: LanguageModels, schema: str
) -> DataFrame:
    params = replace(fitted, models=())
    predictions = flat_map_chunks(
        _score_windows(docs, fitted.models),
        lambda chunk: (
            chunk["digest"],
            *_predict_languages(_scores_from_joined_batch(chunk), params),
        ),
        f"digest binary, {schema}",
    )
    output_cols = predictions.columns[1:]
    join_key, struct_col = (
        unique_column_name(name, docs.columns) for name in ("_digest", "_verdict")
    )
    table = materialise_with_stats(
        predictions.select(F.col("digest").alias(join_key), *output_cols)
    )
    table = replace(
        table,
        rows=table.rows.select(join_key, F.struct(*output_cols).alias(struct_col)),
    )
    keyed = docs.withColumn(join_key, F.unhex(F.sha2(sanitise_text(), 256)))
    joined = lookup(keyed, table, [join_key]).select(
        *map(quoted, docs.columns), struct_col
    )
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in output_cols}
    ).drop(struct_col)


def _identify_batch(texts: pa.Array, fitted: LanguageModels) -> Columns:
    if not fitted.languages:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
    return _predict_languages(_score_texts(texts, fitted.models), fitted)


def _predict_languages(scores: _EntropyScores, fitted: LanguageModels) -> Columns:
    entropies, lengths, nonconformity = scores
    noise_margin = _CHANCE_BITS / np.sqrt(np.maximum(lengths, 1))
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    is_empty = lengths == 0
    return (
        np.where(is_empty, UNDETERMINED, np.array(fitted.languages, object)[best_idx]),
        np.where(
            is_empty, 0.0, _posteriors(entropies, lengths, fitted.sharpness).max(axis=1)
        ),
        pa.array(min_entropy, mask=is_empty),
        is_empty | (nonconformity - noise_margin > fitted.max_bits[best_idx]),
    )


def _score_texts(texts: pa.Array, models: Sequence[CharacterModel]) -> _EntropyScores:
    ngrams, offsets = character_ngrams(texts)
    # N-grams repeat heavily, so deduplicate them before scoring.
    distinct, _ = np.unique(ngrams, return_counts=True)
    distinct = distinct[np.argsort(mix64(distinct))]
    inverse = HashIndex(mix64(distinct)).find(mix64(ngrams))
    text_idx, _, window_offsets = split_windows(offsets)
    bits = np.column_stack(
        [
            run_sums(model.bits(distinct).take(inverse), window_offsets, float)
            for model in models
        ]
    )
    return _aggregate_window_scores(
        bits, np.diff(window_offsets), np.bincount(text_idx)
    )


def _score_windows(docs: DataFrame, models: NgramTables) -> DataFrame:
    texts = docs.select(sanitise_text()).distinct()
    return models.stretch_bits(texts.withColumn("digest", text_digest()))


def _scores_from_joined_batch(chunk: pa.RecordBatch) -> _EntropyScores:
    bits, n_symbols = (chunk[name].flatten().to_numpy() for name in ("bits", "symbols"))
    n_windows = chunk["symbols"].value_lengths().to_numpy()
    return _aggregate_window_scores(
        bits.reshape(len(n_symbols), -1), n_symbols, n_windows
    )


def _aggregate_window_scores(
    bits: np.ndarray, n_symbols: np.ndarray, n_windows: np.ndarray
) -> _EntropyScores:
    """Aggregate each window's bits per model and symbol count into per-text scores."""
    text_idx, _ = expand_runs(n_windows)
    starts = lengths_to_offsets(n_windows)[:-1]
    lengths = np.add.reduceat(n_symbols, starts)
    rates = bits.min(axis=1) / np.maximum(n_symbols, 1)
    medians = rates[np.lexsort((rates, text_idx))][starts + (n_windows - 1) // 2]
    entropies = np.add.reduceat(bits, starts) / np.maximum(lengths, 1)[:, None]
    return _EntropyScores(entropies, lengths, medians)


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Convert cross-entropies to posterior probabilities with a temperature-scaled softmax.

    Logits scale with the square root of text length because symbols are far from independent.
    """
    excess = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-inverse_temperature * np.sqrt(lengths)[:, None] * excess)
    return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(labelled: pa.RecordBatch) -> Columns:
    """Count n-grams per language, in all texts (``n``) and excluding the holdout (``n_fit``)."""
    ngrams, offsets = character_ngrams(labelled["text"])
    languages = labelled["lang"].dictionary_encode()
    groups = 2 * languages.indices.to_numpy() + labelled["aside"].to_numpy(
        zero_copy_only=False
    )
    parts = []
    for group in np.unique(groups):
        group_ngrams = [
            ngrams[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(groups == group)
        ]
        distinct, counts = np.unique(np.concatenate(group_ngrams), return_counts=True)
        language_id, is_holdout = divmod(group, 2)
        parts.append(
            (
                np.full(len(distinct), language_id),
                distinct,
                counts,
                counts * (not is_holdout),
            )
        )
    language_ids, *columns = map(np.concatenate, zip(*parts))
    return languages.dictionary.take(language_ids), *columns


def _build_models(
    counts: Measured, languages: Sequence[str], count_col: str, max_grams: int
) -> list[CharacterModel] | NgramTables:
    counts_df = counts.rows.select("lang", "gram", F.col(count_col).alias("n")).filter(
        "n > 0"
    )
    if counts.n_rows > max_grams:
        return NgramTables(counts_df, languages, max_grams)
    collected = counts_df.toArrow()
    tables = (collected.filter(pc.field("lang") == language) for language in languages)
    return [
        CharacterModel(table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy())
        for table in tables
    ]


def _prepare_entropy_scoring(
    docs: DataFrame, models: Sequence[CharacterModel] | NgramTables
) -> tuple[DataFrame, Callable[[pa.RecordBatch], _EntropyScores]]:
    """Return one row per document, including ``lang``, and a function to score a chunk of them."""
    if isinstance(models, NgramTables):
        keyed = docs.select("lang", text_digest().alias("digest"))
        window_scores = materialise_with_stats(_score_windows(docs, models))
        return lookup(keyed, window_scores, ["digest"]), _scores_from_joined_batch
    broadcast = broadcast_model(docs.sparkSession, models)
    return docs, lambda chunk: _score_texts(chunk["text"], broadcast.value)


def _calibration_counts(
    holdout: DataFrame,
    languages: Sequence[str],
    models: Sequence[CharacterModel] | NgramTables,
) -> pa.Table:
    """Sum text counts and Brier loss per inverse temperature, by language and nonconformity bin."""
    scoring_df, score_chunk = _prepare_entropy_scoring(holdout, models)

    def compute_stats(chunk: pa.RecordBatch) -> Columns:
        scores = score_chunk(chunk)
        labels = chunk["lang"].filter(scores.lengths > 0)
        entropies, lengths, nonconformity = (
            values[scores.lengths > 0] for values in scores
        )
        language_ids = pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()
        one_hot = language_ids[:, None] == np.arange(len(languages))
        errors = (
            _posteriors(entropies, lengths, value) - one_hot
            for value in _INVERSE_TEMPERATURES
        )
        bins = np.ceil(nonconformity * _STEPS_PER_BIT)
        return (
            labels,
            bins,
            np.ones(len(labels)),
            *((error**2).sum(axis=1) for error in errors),
        )

    loss_fields = ", ".join(
        f"loss_{i} double" for i in range(len(_INVERSE_TEMPERATURES))
    )
    schema = f"lang string, step long, n long, {loss_fields}"
    return sum_by_key(scoring_df, compute_stats, schema, ["lang", "step"]).toArrow()


def _rejection_threshold(
    calibration: pa.Table, uniform_bits: float, false_rejections: float
) -> float:
    calibration = calibration.sort_by("step")
    bits = calibration["step"].to_numpy() / _STEPS_PER_BIT
    counts = calibration["n"].to_numpy()
    if counts.sum() < _MIN_TRIALS:
        return bits.max(initial=uniform_bits)
    rank = min(math.ceil((counts.sum() + 1) * (1 - false_rejections)), counts.sum())
    median, quantile = bits[
        np.searchsorted(np.cumsum(counts), [counts.sum() / 2, rank])
    ]
    return max(quantile, _USUAL_RANGE * median)

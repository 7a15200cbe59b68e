"""Kneser-Ney models stored as Spark tables, for models too large to broadcast.

Uses the same estimates as :class:`CharacterModel`, computed from all n-grams. Surprisal is
precomputed and broadcast for the most frequent n-grams; all others are scored with a join.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.arrays import HashIndex, lengths_to_offsets, mix64, run_sums
from tocsin.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    character_ngrams,
    ney_discount,
    split_windows,
)
from tocsin.llm.tasks import Columns, flat_map_chunks, broadcast_model
from tocsin.operators.lookup import lookup
from tocsin.sources.records import local_table
from tocsin.sources.scratch import materialise_with_stats, materialise


class NgramTables:
    """Per-language n-gram models, each with a uniform baseline surprisal in ``guessing_bits``."""

    def __init__(self, counts: DataFrame, languages: Sequence[str], max_broadcast: int):
        """Fit the models from the count ``n`` of each ``lang`` and ``gram``."""
        self._languages = list(languages)
        ngrams = _count_all_orders(counts)
        order_stats = (
            ngrams.groupBy("lang", "width")
            .agg(F.count("*"), *(F.count_if(F.col("n") == n) for n in (1, 2)))
            .collect()
        )
        n_symbols = {
            language: n for language, width, n, *_ in order_stats if width == 1
        }
        self.guessing_bits = [
            math.log2(n_symbols.get(language, 0) + 1) for language in languages
        ]
        discounts = local_table(
            counts.sparkSession,
            [
                (language, width, ney_discount(*counts_of_counts))
                for language, width, _, *counts_of_counts in order_stats
            ],
            "lang string, width int, discount double",
        )
        ngrams_with_discounts = ngrams.join(F.broadcast(discounts), ["lang", "width"])
        self._factors = materialise_with_stats(_factors(ngrams_with_discounts))

        totals = counts.groupBy("gram").agg(F.sum("n").alias("n"))
        top_ngrams = totals.orderBy(F.desc("n"), "gram").limit(
            max_broadcast // len(languages)
        )
        precomputed = self._bits(top_ngrams).toArrow()
        hashes = mix64(precomputed["gram"].to_numpy().view(np.uint64))
        sort_idx = np.argsort(hashes)
        bits = (
            precomputed["bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(languages))
        )
        # Append a zero sentinel for n-grams that are not broadcast; the join scores those.
        bits = np.vstack([bits[sort_idx], np.zeros(len(languages))]).T.copy()
        self._known = broadcast_model(
            counts.sparkSession, (HashIndex(hashes[sort_idx]), bits)
        )

    def stretch_bits(self, texts: DataFrame) -> DataFrame:
        """Score each distinct ``digest`` and ``text``, returning each window's length (``symbols``)
        and its surprisal under each model (``bits``), flattened in window order.
        """
        broadcast_scores = self._known
        schema = "digest binary, place long, symbols long, bits array<double>, others array<long>"
        partial_scores = materialise(
            flat_map_chunks(
                texts, lambda chunk: _read(chunk, *broadcast_scores.value), schema
            )
        )
        keys = ["digest", "place", "symbols"]
        unscored_ngrams = partial_scores.select(
            *keys, F.explode("others").alias("gram")
        )
        ngram_scores = materialise_with_stats(
            self._bits(unscored_ngrams.select("gram").distinct())
        )
        joined_scores = lookup(unscored_ngrams, ngram_scores, ["gram"], "inner")
        # Sum in sorted order so that floating-point rounding is deterministic.
        total_bits = F.aggregate(
            F.sort_array(F.collect_list("bits")),
            F.array_repeat(F.lit(0.0), len(self._languages)),
            lambda acc, bits: F.zip_with(acc, bits, lambda left, right: left + right),
        )
        return (
            partial_scores.drop("others")
            .unionByName(joined_scores.drop("gram"))
            .groupBy(keys)
            .agg(total_bits.alias("bits"))
            .groupBy("digest")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", "symbols", "bits"))
                ).alias("parts")
            )
            .selectExpr(
                "digest", "parts.symbols AS symbols", "flatten(parts.bits) AS bits"
            )
        )

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute per-model surprisal (``bits``) for each distinct ``gram``, even if unseen."""
        factor_keys = []
        for width in range(1, ORDER + 1):
            for slot, key in (
                (width, _suffix(width)),
                (-width, _context(_suffix(width))),
            ):
                factor_keys.append(
                    F.struct(F.lit(slot).alias("slot"), key.alias("key"))
                )
        keyed_df = materialise(ngrams).select("gram", F.inline(F.array(*factor_keys)))
        ngram_factors = (
            lookup(keyed_df, self._factors, ["slot", "key"])
            .groupBy("gram")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("slot", "factors"))).alias(
                    "slots"
                )
            )
        )

        def compute_surprisal(language: Column) -> Column:
            probability = F.lit(2.0**-SYMBOL_BITS)
            for width in range(1, ORDER + 1):
                probability *= F.coalesce(F.col("slots")[-width][language], F.lit(1.0))
                probability += F.coalesce(F.col("slots")[width][language], F.lit(0.0))
            return -F.log2(probability)

        return ngram_factors.select(
            "gram", F.transform(F.lit(self._languages), compute_surprisal).alias("bits")
        )


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Count n-grams of every order (``width``), using continuation counts for lower orders."""
    counts_by_order = [counts.select("lang", "gram", "n", F.lit(ORDER).alias("width"))]
    for width in range(ORDER - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy("lang", _suffix(width).alias("gram"))
        counts_by_order.append(
            materialise(
                by_suffix.agg(F.count("*").alias("n"), F.lit(width).alias("width"))
            )
        )
    return reduce(DataFrame.union, counts_by_order)


def _factors(ngrams: DataFrame) -> DataFrame:
    """Build a map of ``factors`` by language for each ``slot`` and ``key``.

    Slot ``width`` holds discounted n-gram probabilities; ``-width`` holds context backoff weights.
    """
    keys = ["lang", "width", "context"]
    ngrams = ngrams.withColumn("context", _context(F.col("gram")))
    contexts = materialise_with_stats(
        ngrams.groupBy(keys).agg(
            F.sum("n").alias("total"), (F.max("discount") * F.count("*")).alias("spare")
        )
    )
    discounted_probs = lookup(ngrams, contexts, keys, "inner").selectExpr(
        "width AS slot",
        "gram AS key",
        "lang",
        "float((n - discount) / total) AS factor",
    )
    backoff_weights = contexts.rows.selectExpr(
        "-width", "context", "lang", "float(spare / total)"
    )
    factors = F.map_from_entries(F.collect_list(F.struct("lang", "factor")))
    return (
        discounted_probs.union(backoff_weights)
        .groupBy("slot", "key")
        .agg(factors.alias("factors"))
    )


def _read(chunk: pa.RecordBatch, ngram_index: HashIndex, bits: np.ndarray) -> Columns:
    """For each window, sum the broadcast n-grams' bits per model and list the remaining n-grams."""
    ngrams, bounds = character_ngrams(chunk["text"])
    doc_idx, positions, window_bounds = split_windows(bounds)
    score_idx = ngram_index.find(mix64(ngrams))
    is_missing = score_idx == len(ngram_index)
    window_bits = np.column_stack(
        [
            run_sums(model_bits.take(score_idx), window_bounds, float)
            for model_bits in bits
        ]
    )
    return (
        chunk["digest"].take(doc_idx),
        positions,
        np.diff(window_bounds),
        pa.ListArray.from_arrays(
            np.arange(len(window_bounds)) * len(bits), window_bits.ravel()
        ),
        pa.ListArray.from_arrays(
            lengths_to_offsets(run_sums(is_missing, window_bounds)),
            ngrams[is_missing].view(np.int64),
        ),
    )


def _suffix(width: int) -> Column:
    ngram = F.col("gram")
    return ngram if width == ORDER else ngram.bitwiseAND((1 << SYMBOL_BITS * width) - 1)


def _context(ngram: Column) -> Column:
    return F.shiftrightunsigned(ngram, SYMBOL_BITS)

"""Detect verbatim or edited benchmark items in training documents using seeded alignment.

1. Select rare word n-grams of the items as seeds. Rarity is the surprisal of an n-gram's words in
   the whole corpus, minus a penalty if several items share it. Using the frequency of the n-gram
   itself would miss exactly the items that have leaked most often. For the same reason, a word
   used by only one item is treated as rare regardless of its corpus frequency.
2. Scan the corpus with a size-bounded Bloom filter and keep the passages around candidate seeds.
   The rest of the corpus is never stored or shuffled.
3. Join passages to items on their seeds and align each candidate pair word by word.
   The unmatched parts of both are aligned again to detect reordered clauses.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted, unique_column_name
from tocsin.llm.alignment import MATCH_SCORE, clause_alignments
from tocsin.llm.arrays import lengths_to_offsets, expand_runs
from tocsin.llm.bloom import BloomFilter, build_bloom_filter
from tocsin.llm.identity import document_key
from tocsin.llm.tasks import (
    Columns,
    with_text_annotations,
    flat_map_chunks,
    broadcast_model,
    sum_by_key,
    sanitise_text,
)
from tocsin.llm.words import Words
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured, materialise_with_stats, materialise

# Sentinel key for the corpus-wide total in the word counts.
_TOTAL_WORDS_KEY = 0
_PASSAGE_SCHEMA = (
    "doc_id long, doc_key binary, tile long, words array<long>, starts array<int>, "
    "ends array<int>, grams array<long>, places array<int>"
)
_ALIGNMENT_SCHEMA = (
    "doc_id long, doc_key binary, item_id long, n_words int, best_clause int, score int, "
    "start int, end int"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = 0.5,
    min_words: int = 8,
    definite_match_words: int = 13,
    seed_words: int = 3,
    min_seed_bits: float = 24.0,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Returns ``doc_id``, ``doc_key`` (a digest of id and text), ``item_id``, and the best alignment's
    ``similarity`` (1 for a complete verbatim copy) with its ``start`` and ``end`` offsets in the
    document, in code points. Ties go to the earliest alignment.

    An alignment is a match if one clause scores at least ``definite_match_words`` verbatim words,
    or if all clauses together reach ``min_similarity`` and score at least ``min_words`` words (or
    the whole item, if shorter). Each reordering costs as much as a word substitution. Case,
    punctuation and whitespace are ignored. Seeds are n-grams of ``seed_words`` words with at least
    ``min_seed_bits`` of surprisal; the rarer half of each item's n-grams is always included.

    Null texts and texts shorter than a seed never match. Ids may be null or non-unique, and
    duplicate rows count once. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("doc_key"), sanitise_text()
    )
    items = _hash_benchmark_items(benchmark, seed_words)
    (max_item_words,) = items.rows.selectExpr("max(size(item))").first()
    seeds = _select_seed_ngrams(
        items.rows, _word_counts(texts, items.rows), seed_words, min_seed_bits
    )

    # Upper bound on the length of an alignment with a positive score.
    max_span = (MATCH_SCORE + 1) * (max_item_words or 1)
    seed_filter = broadcast_model(
        docs.sparkSession, build_bloom_filter(seeds.rows.select("gram"), seeds.n_rows)
    )
    candidate_passages = flat_map_chunks(
        texts,
        lambda chunk: _extract_candidate_passages(
            chunk, seed_filter.value, seed_words, max_span
        ),
        _PASSAGE_SCHEMA,
    )
    passages = materialise(candidate_passages.dropDuplicates(["doc_key", "tile"]))
    seed_hits = passages.selectExpr(
        "doc_key", "tile", "inline(arrays_zip(grams, places)) AS (gram, place)"
    )
    pairs = (
        lookup(seed_hits, seeds, ["gram"], "inner")
        .groupBy("doc_key", "tile", "item_key")
        .agg(F.min("place").alias("first_seed"), F.max("place").alias("last_seed"))
        .join(passages.drop("grams", "places"), ["doc_key", "tile"])
    )
    pairs_with_items = lookup(pairs, items, ["item_key"], "inner").drop("item_grams")
    alignments = flat_map_chunks(pairs_with_items, _align, _ALIGNMENT_SCHEMA)

    n_words = F.col("n_words")
    required_words = F.greatest(
        min_similarity * n_words, F.least(n_words, F.lit(min_words))
    )
    similarity = (F.col("score") / (MATCH_SCORE * n_words)).alias("similarity")
    is_definite_match = F.col("best_clause") >= MATCH_SCORE * definite_match_words
    return (
        alignments.filter(
            is_definite_match | (F.col("score") >= MATCH_SCORE * required_words)
        )
        .groupBy("doc_id", "doc_key", "item_id")
        .agg(F.min(F.struct(-F.col("score"), "start", "end", similarity)).alias("best"))
        .select(
            "doc_id", "doc_key", "item_id", "best.similarity", "best.start", "best.end"
        )
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the highest ``similarity`` to every row."""
    docs = docs.drop("contaminated", "item_ids", "similarity")
    join_key = unique_column_name("_doc_key", docs.columns)
    matches_by_doc = matches.groupBy(F.col("doc_key").alias(join_key)).agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return lookup(
        docs.withColumn(join_key, document_key()),
        materialise_with_stats(matches_by_doc),
        [join_key],
    ).selectExpr(
        *map(quoted, docs.columns),
        "similarity IS NOT NULL AS contaminated",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(similarity, 0D) AS similarity",
    )


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> Measured:
    """Return ``item_key``, ``item_id`` and the word and n-gram hashes of each distinct item."""

    def hash_texts(texts: pa.Array) -> Columns:
        words = Words.folded(texts)
        ngrams = words.grams(seed_words)
        ngram_bounds = np.searchsorted(ngrams.texts, np.arange(len(texts) + 1))
        return _to_list_array(words.bounds, words.hashes()), _to_list_array(
            ngram_bounds, ngrams.hashes
        )

    distinct_df = benchmark.select(
        F.col("item_id").cast("long"), sanitise_text()
    ).distinct()
    keyed_df = distinct_df.withColumn("item_key", F.xxhash64("item_id", "text"))
    hashed_df = with_text_annotations(
        keyed_df, hash_texts, "item array<long>, item_grams array<long>"
    )
    return materialise_with_stats(hashed_df.drop("text"))


def _word_counts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences of each word shared by several items, plus the total word count."""
    items_per_word = (
        items.selectExpr("explode(array_distinct(item)) AS word")
        .groupBy("word")
        .count()
    )
    shared_words = materialise_with_stats(
        items_per_word.filter("count > 1").select("word")
    )
    word_filter = broadcast_model(
        texts.sparkSession, build_bloom_filter(shared_words.rows, shared_words.n_rows)
    )

    def count_words(chunk: pa.RecordBatch) -> Columns:
        hashes = Words.folded(chunk["text"]).hashes()
        words, counts = np.unique(hashes, return_counts=True)
        hits = word_filter.value.passing(words)
        return np.append(words[hits], np.uint64(_TOTAL_WORDS_KEY)), np.append(
            counts[hits], len(hashes)
        )

    counts = sum_by_key(
        texts.select("text"), count_words, "word long, n long", ["word"]
    )
    required_keys = shared_words.rows.union(
        texts.sparkSession.range(_TOTAL_WORDS_KEY, _TOTAL_WORDS_KEY + 1, 1, 1)
    )
    return materialise(counts.join(required_keys, "word", "semi"))


def _select_seed_ngrams(
    items: DataFrame, word_counts: DataFrame, seed_words: int, min_bits: float
) -> Measured:
    """Return the rare n-grams of each item as (``gram``, ``item_key``) pairs."""
    total_words = (
        word_counts.filter(f"word = {_TOTAL_WORDS_KEY}").agg(F.sum("n")).first()[0] or 0
    )
    word_surprisal = math.log2(total_words + 1) - F.expr("log2(nvl(n, 0) + 1)")
    item_window = Window.partitionBy("item_key")
    ngrams = (
        items.selectExpr(
            "item_key", "posexplode(arrays_zip(item, item_grams)) AS (place, at)"
        )
        .selectExpr("item_key", "place", "at.item AS word", "at.item_grams AS gram")
        .join(word_counts, "word", "left")
        .withColumn(
            "bits",
            F.sum(word_surprisal).over(
                item_window.orderBy("place").rowsBetween(0, seed_words - 1)
            ),
        )
    )
    items_per_ngram = (
        items.selectExpr("explode(array_distinct(item_grams)) AS gram")
        .groupBy("gram")
        .count()
    )
    scored_ngrams = ngrams.join(items_per_ngram, "gram").withColumn(
        "bits", F.expr("bits - log2(count)")
    )
    rank = F.percent_rank().over(item_window.orderBy(F.desc("bits")))
    rare_ngrams = scored_ngrams.withColumn("rank", rank).filter(
        f"bits >= {min_bits} OR rank <= 0.5"
    )
    return materialise_with_stats(rare_ngrams.select("gram", "item_key").distinct())


def _extract_candidate_passages(
    chunk: pa.RecordBatch, seed_filter: BloomFilter, seed_words: int, tile_size: int
) -> Columns:
    """Extract each tile of ``tile_size`` words that may contain a seed, with its adjacent tiles."""
    words = Words.folded(chunk["text"])
    ngrams = words.grams(seed_words)
    hits = seed_filter.passing(ngrams.hashes)
    hit_hashes, hit_doc_idx, hit_positions = (values[hits] for values in ngrams)
    n_tiles = words.counts.max() // tile_size + 1
    tile_keys, hit_passage_idx, n_hits = np.unique(
        hit_doc_idx * n_tiles + hit_positions // tile_size,
        return_inverse=True,
        return_counts=True,
    )
    doc_idx, tile_idx = np.divmod(tile_keys, n_tiles)
    passage_starts = np.maximum(tile_idx - 1, 0) * tile_size
    lengths = (
        np.minimum((tile_idx + 2) * tile_size, words.counts[doc_idx]) - passage_starts
    )
    passage_idx, positions = expand_runs(lengths)
    word_idx = (words.bounds[doc_idx] + passage_starts)[passage_idx] + positions
    doc_offsets = words.characters.bounds[doc_idx][passage_idx]
    to_word_lists = partial(_to_list_array, lengths_to_offsets(lengths))
    to_hit_lists = partial(_to_list_array, lengths_to_offsets(n_hits))
    return (
        chunk["doc_id"].take(doc_idx),
        chunk["doc_key"].take(doc_idx),
        tile_idx,
        to_word_lists(words.hashes()[word_idx]),
        to_word_lists(words.starts[word_idx] - doc_offsets),
        to_word_lists(words.ends[word_idx] - doc_offsets),
        to_hit_lists(hit_hashes),
        to_hit_lists(hit_positions - passage_starts[hit_passage_idx]),
    )


def _align(pairs: pa.RecordBatch) -> Columns:
    alignments = []
    columns = "item", "words", "starts", "ends", "first_seed", "last_seed"
    for item, words, starts, ends, first_seed, last_seed in zip(
        *(pairs[name] for name in columns)
    ):
        max_span = (MATCH_SCORE + 1) * len(item)
        offset = max(first_seed.as_py() - max_span, 0)
        passage = words.values.to_numpy()[offset : last_seed.as_py() + max_span]
        clauses = clause_alignments(item.values.to_numpy(), passage)
        score = sum(clause.score - 1 for clause in clauses) + 1
        start = starts[offset + min(clause.start for clause in clauses)].as_py()
        end = ends[offset + max(clause.end for clause in clauses) - 1].as_py()
        alignments.append((len(item), clauses[0].score, score, start, end))
    return pairs["doc_id"], pairs["doc_key"], pairs["item_id"], *zip(*alignments)


def _to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds, values.view(np.int64))

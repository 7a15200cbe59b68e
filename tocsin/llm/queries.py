"""Entry points that take ``(spark, data_dir)`` and run a corpus operator over a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.decontamination import find_contamination, flag_contamination
from tocsin.llm.html_examples import generate_example_pages
from tocsin.llm.html_text import extract_main_text, fit_block_tree
from tocsin.llm.language import fit_languages, identify_languages
from tocsin.llm.mixing import plan_mix
from tocsin.llm.near_duplicates import find_duplicate_clusters
from tocsin.llm.pii import pseudonymise
from tocsin.llm.quality import evaluate_quality
from tocsin.llm.token_counts import count_tokens
from tocsin.llm.toxicity import fit_toxicity, score_toxicity
from tocsin.operators.ranking import RANK, with_rank
from tocsin.sources.scratch import materialise_with_stats, scratch_location
from tocsin.sources.tables import table_location

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET = "spark.tocsin.pseudonymSecret"
COUNT_CACHE = "spark.tocsin.countCache"

# This key is public, so pseudonyms generated with it offer no protection.
_PUBLIC_DEMO_KEY = "public key for trial runs only"
_TOKENIZER = "byte_bpe_50k.json"
_CONTEXT_TOKENS = 512


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by :func:`cycling_weights`; return each document's words used and shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycling_weights(docs))
    doc_usage = plan.placements.groupBy("doc_key").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return plan.documents.join(doc_usage, "doc_key", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "nvl(shards, array()) AS shards",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split's labels and return each document's toxicity score and evidence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "evidence"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contamination(docs, matches).select(
        "doc_id", "contaminated", "item_ids", "similarity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_char", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_tree(generate_example_pages(spark)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    return find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("doc_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and outlier test."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, along with the replaced spans."""
    rewritten = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), pseudonym_key(spark)
    )
    return rewritten.selectExpr(
        "doc_id", "text", "size(pii_spans) AS n_replaced", "pii_spans"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the byte-level tokenizer in ``$TOKENIZER_DIR``.

    Counts are reused across runs if the session configures a persistent cache; otherwise each run
    uses its own scratch cache.
    """
    cache_path = spark.conf.get(COUNT_CACHE, None) or scratch_location(
        spark, "token-counts"
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER)
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, cache_path
    )
    return token_counts.drop("cached").withColumn(
        "over_limit", F.col("n_tokens") > _CONTEXT_TOKENS
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


def held_out() -> Column:
    """Flag documents in the 20% holdout split excluded from training, by a hash of ``doc_id``."""
    return F.expr("nvl(crc32(string(doc_id)) % 5 = 0, false)").alias("held_out")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, with nulls last."""
    sources = with_rank(
        materialise_with_stats(docs.select("source").distinct()),
        [F.asc_nulls_last("source")],
    )
    return sources.selectExpr("source", f"({RANK} - 1) % 3 + 1 AS weight")


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, falling back to an insecure demo-only key."""
    return spark.conf.get(PSEUDONYM_SECRET, _PUBLIC_DEMO_KEY).encode()

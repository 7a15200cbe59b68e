"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. Each stage's output is written as Parquet to shared storage and read back by
the next stage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tocsin.llm import decontamination, language, mixing, near_duplicates, pii
from tocsin.llm.queries import (
    cycling_weights,
    held_out,
    pseudonym_key,
    read_corpus_table,
)
from tocsin.llm.tasks import apply_preserving_columns
from tocsin.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, e.g. null text or no letters."""
    models = language.fit_languages(docs.filter(~held_out()))
    return apply_preserving_columns(
        docs, lambda df: language.identify_languages(df, models).filter("NOT rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return near_duplicates.drop_duplicates(
        docs, near_duplicates.find_duplicate_clusters(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text are kept."""
    leaks = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return apply_preserving_columns(
        docs,
        lambda df: decontamination.flag_contamination(df, leaks).filter(
            "NOT contaminated"
        ),
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII, keeping all rows. Text length is preserved, so ``n_chars`` stays valid."""
    return apply_preserving_columns(
        docs, lambda df: pii.pseudonymise(df, pseudonym_key(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sharded mix, one row per sampled document copy. Skip texts with no words."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, cycling_weights(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``. Extra columns pass through; empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs

"""Tests for source mixing: exact quotas, balanced shards and hypergeometric sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_on_whitespace,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.hypergeometric import hypergeometric, multivariate_hypergeometric
from tocsin.llm.mixing import apply_mix, plan_mix
from tocsin.sources.records import local_table


def weights(spark, rows):
    return local_table(spark, rows, "source string, weight double")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = [3, 0, 5, 1, 2]
    sample_col = multivariate_hypergeometric(F.lit(counts), F.lit(4), F.col("id"))
    outcomes = Counter(
        tuple(sample) for (sample,) in spark.range(20_000).select(sample_col).collect()
    )
    for sample, n in outcomes.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(
            sum(counts), 4
        )
        assert sum(sample) == 4 and n / 20_000 == pytest.approx(probability, abs=0.01)


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    sample_col = hypergeometric(
        F.lit(3 * 10**8), F.lit(7 * 10**8), F.lit(5 * 10**8), F.col("id")
    )
    mean, stddev = (
        spark.range(40)
        .select(sample_col.alias("n"))
        .agg(F.avg("n"), F.std("n"))
        .first()
    )
    assert mean == pytest.approx(1.5e8, abs=4000) and stddev == pytest.approx(
        7246, rel=0.3
    )


def test_mix_meets_source_targets_with_balanced_shuffled_shards(any_session):
    texts = [generate_text(n, 10) for n in range(1100)]
    sources = ["hot"] * 800 + [None] * 200 + ["scarce"] * 20 + ["unwanted"] * 80
    docs = with_conflicting_columns(documents(any_session, texts, sources=sources))
    weights_df = weights(
        any_session, [("hot", 1), (None, 1), ("scarce", 2), ("absent", 9)]
    )
    plan = plan_mix(docs, weights_df, block_words=20, shard_blocks=50)
    rows = apply_mix(docs, plan).toPandas().fillna("null")

    assert dict(rows.groupby("source").taken.sum()) == {
        "hot": 5200,
        "null": 5200,
        "scarce": 600,
    }
    copy_counts = rows.groupby(["source", "doc_id"]).size()
    assert [set(copy_counts[source]) for source in ("hot", "null", "scarce")] == [
        {1},
        {2, 3},
        {3},
    ]
    assert list(rows.groupby("shard").taken.sum()) == [1000] * 11
    for _, shard in rows.groupby("shard"):
        assert list(shard.position) == list(range(100))
        assert 0.2 < (shard.source == "hot").mean() < 0.75
        assert (shard.source != shard.source.shift()).sum() > 30


def test_edge_case_mix_plan_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 70_000), "twice", "twice", "same id"]
    docs = documents(spark, texts, ids=[None] * 9 + [1, 2, 2, 2])
    plan, repartitioned_plan = (
        plan_mix(df, weights(spark, [(None, 1)]), block_words=8, shard_blocks=16)
        for df in (docs, docs.repartition(3))
    )
    assert_same_rows(plan.placements, repartitioned_plan.placements)
    mixed = apply_mix(docs, plan).select("text", "taken").collect()
    assert sorted(mixed) == sorted(
        {(t, len(split_on_whitespace(t))) for t in texts if split_on_whitespace(t)}
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, queries.cycling_weights(docs))).isEmpty()


def test_sample_corpus_mix_follows_cycling_weights(spark, small_data):
    docs = queries.read_corpus_table(spark, small_data, "documents").toPandas()
    rows = queries.source_mix(spark, small_data).toPandas().merge(docs, validate="1:1")
    assert len(rows) == len(docs) and list(rows["size"]) == [
        len(split_on_whitespace(t)) for t in rows.text
    ]
    assert (rows.taken <= 3 * rows["size"]).all()
    sources = rows.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    source_weights = [i % 3 + 1 for i in range(len(sources))]
    scale = (sources.target / source_weights).max()
    assert list(sources.target) == pytest.approx(
        [min(scale * w, 3 * n) for w, n in zip(source_weights, sources["size"])]
    )
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), abs=0.5)

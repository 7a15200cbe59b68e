"""Tests for toxicity scoring: held-out accuracy and evidence. The insults are synthetic."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.toxicity import fit_toxicity, score_toxicity
from tocsin.sources.records import local_table


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, toxic int")


def test_predicts_held_out_labels(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    scores = (
        queries.toxicity_scores(spark, medium_data)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    held_out = scores[scores.held_out].dropna()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02
    evidence_ids = {
        example["doc_id"] for evidence in scores.evidence for example in evidence
    }
    assert evidence_ids and not evidence_ids & set(scores.doc_id[scores.held_out])


def test_scores_reflect_density_of_toxic_word_variants_in_full_text(spark):
    train_texts = [
        generate_text(n, 60) + f" grumbl{'aeiou'[n % 5]}x" * (2 * (n < 30))
        for n in range(200)
    ]
    query_texts = [
        generate_text(-1, 60) + " GRUMBLERS grumbling",
        generate_text(-2, 70_000) + " grumblax" * 2500,
        generate_text(-3, 9000) + " grumblax",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark,
        train_texts + query_texts * 2,
        ids=[*range(200), *[None] * (2 * len(query_texts))],
    )
    edge_case_labels = [(0, 0), (40, None), (None, 1), (999, 1)]
    labels_df = labels(
        spark, [(n, int(n < 30)) for n in range(200)] * 2 + edge_case_labels
    )
    docs = with_conflicting_columns(docs)
    labels_df = with_conflicting_columns(labels_df)
    model = fit_toxicity(docs, labels_df, max_examples=100)
    rows = score_toxicity(docs.where("doc_id IS NULL"), model).collect()

    assert (
        list(model.examples.labels).count(0) == 100
        and model.examples.labels.sum() == 30
    )
    assert rows[: len(query_texts)] == rows[len(query_texts) :]
    assert [row.score > 0.5 for row in rows[: len(query_texts)]] == [True, True] + [
        False
    ] * 10
    assert all(example.toxic and example.doc_id < 30 for example in rows[0].evidence)
    assert (
        len(rows[0].evidence) == 15
        and rows[3].evidence == []
        and 0 < rows[3].score < 0.1
    )


def test_separates_toxic_from_clean_texts_with_few_labels(spark, small_data):
    labels_df = queries.read_corpus_table(spark, small_data, "labels")
    scores = (
        queries.toxicity_scores(spark, small_data).join(labels_df, "doc_id").toPandas()
    )
    toxic, clean = (
        scores[~scores.held_out & (scores.toxic == label)] for label in (1, 0)
    )
    assert toxic.score.min() > clean.score.median()
    for nearest, *_ in toxic.evidence:
        assert nearest["toxic"] == 1 and nearest["cosine"] == pytest.approx(1)


def test_detects_rare_insults_and_ranks_exact_matches_first_in_evidence(spark):
    insults = ["zorflik"] * 2 + ["quaxmud"] * 3 + ["wyxthog"] * 4 + ["grumblax"] * 15
    train_texts = [
        generate_text(n, 60) + f" {word}" * 2
        for n, word in enumerate(insults + [""] * 176)
    ]
    labels_df = labels(spark, [(n, int(n < len(insults))) for n in range(200)])
    model = fit_toxicity(documents(spark, train_texts), labels_df)
    query_texts = [
        generate_text(-500, 60) + f" {word}" * 2
        for word in ("", "zorflik", "quaxmud", "wyxthog")
    ]
    clean, *rows = score_toxicity(
        documents(spark, query_texts + train_texts), model
    ).collect()

    for row, ids in zip(rows, [{0, 1}, {2, 3, 4}, {5, 6, 7, 8}]):
        assert {example.doc_id for example in row.evidence[: len(ids)]} == ids
        assert row.score > 0.5 > clean.score
    assert [row.evidence[0].doc_id for row in rows[3:]] == list(range(200))


def test_scores_are_zero_without_training_examples(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(
        documents(spark, ["word", None]), model
    ).toPandas().score.tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()

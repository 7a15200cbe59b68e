"""Tests for language identification, using a reference model and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.kneser_ney import CharacterModel, character_ngrams
from tocsin.llm.language import fit_languages, identify_languages

SYLLABLES = {"north": "sk ar öl ve ng ur", "south": "la mo ri ña te co"}


def test_character_model_matches_interpolated_kneser_ney():
    def extract_ngrams(text):
        padded = f"\0\0 {text} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    def probability(gram, counts):
        backoff = (
            probability(gram[1:], Counter(g[1:] for g in counts))
            if gram[1:]
            else 2**-16
        )
        context_counts = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        if not context_counts:
            return backoff
        return (
            max(counts[gram] - discount, 0) + discount * len(context_counts) * backoff
        ) / sum(context_counts)

    train_text = generate_text(0, 60)
    test_text = generate_text(1, 8) + " xyz"
    model = CharacterModel(
        *np.unique(character_ngrams(pa.array([train_text]))[0], return_counts=True)
    )
    grams, offsets = character_ngrams(
        pa.array(["before", "...", test_text.upper() + "!?"])
    )
    expected = [
        -math.log2(probability(gram, Counter(extract_ngrams(train_text))))
        for gram in extract_ngrams(test_text)
    ]
    assert list(model.bits(grams[offsets[2] :])) == pytest.approx(expected, abs=1e-5)


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labelled = queries.read_corpus_table(spark, medium_data, "documents")
    rows = (
        queries.document_languages(spark, medium_data)
        .join(labelled, "doc_id")
        .toPandas()
    )
    assert len(rows) == labelled.count() and 0.15 < rows.held_out.mean() < 0.25
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.99
    assert rows.score.between(0, 1).all() and rows.rejected.mean() <= 0.005


def test_rejects_language_excluded_from_training(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data, "documents")
    (unknown,) = docs.selectExpr("max(lang)").first()
    rows = identify_languages(
        docs, fit_languages(docs.where(docs.lang != unknown))
    ).toPandas()
    assert rows.rejected[rows.lang == unknown].mean() >= 0.9
    assert rows.rejected[rows.lang != unknown].mean() <= 0.002


@pytest.fixture(scope="module")
def fitted(spark):
    langs = list(SYLLABLES) * 1500
    texts = [generate_text(n, 20, SYLLABLES[lang]) for n, lang in enumerate(langs)]
    train_df = documents(
        spark, [*texts, None, "", "ignored"], langs=[*langs, "north", "mute", None]
    )
    return fit_languages(with_conflicting_columns(train_df), false_rejections=0.05)


def test_bounds_false_rejection_rate_and_rejects_unknown_languages(spark, fitted):
    texts = [generate_text(-n, 20, SYLLABLES["south"]) for n in range(5000, 6000)]
    rows = identify_languages(
        documents(spark, [*texts, generate_text(1, 20), "привет мир"]), fitted
    ).toPandas()
    assert fitted.languages == ["north", "south"]
    assert (
        set(rows.lang_pred[:1000]) == {"south"} and rows.rejected[:1000].mean() < 0.08
    )
    assert rows.rejected[1000:].all()


def test_accepts_mixed_languages_and_minor_noise(spark, fitted):
    north, south = (
        generate_text(-1, 60, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        f"{north} {south}",
        f"{north} {'qxzjw ' * 15}",
        f"{north} {generate_text(1, 200)}",
    ]
    rows = identify_languages(documents(spark, texts), fitted).collect()
    assert [row.rejected for row in rows] == [False, False, True]


def test_handles_edge_case_long_and_duplicate_texts(spark, fitted):
    mostly_north = (
        generate_text(0, 2000, SYLLABLES["south"])
        + " "
        + generate_text(0, 80_000, SYLLABLES["north"])
    )
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, mostly_north] * 2, ids=[None] * 20)
    )
    rows = identify_languages(docs, fitted).collect()
    assert (
        rows[:10] == rows[10:]
        and rows[9].lang_pred == "north"
        and rows[0]["a.b"] == "own"
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in rows[:5]} == {
        ("und", 0, True)
    }
    assert all(
        row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1 for row in rows[5:10]
    )


def test_results_are_independent_of_broadcast_size(any_session):
    syllables = SYLLABLES | {"east": "語 言 高 長 門 雨 日 本"}
    langs = list(syllables) * 120
    texts = [generate_text(n, 20, syllables[lang]) for n, lang in enumerate(langs)]
    train_docs = documents(any_session, [*texts, "tiny"], langs=[*langs, "rare"])
    test_docs = [
        *texts[:6],
        " ".join(texts[:9]),
        generate_text(1, 50),
        *EDGE_CASE_TEXTS,
    ] * 2
    test_docs = with_conflicting_columns(documents(any_session, test_docs))
    broadcast = fit_languages(train_docs)
    joined = fit_languages(train_docs, max_grams=400)

    assert (
        list(joined.max_bits) == list(broadcast.max_bits)
        and joined.sharpness == broadcast.sharpness
    )
    expected, actual = (
        identify_languages(test_docs, models) for models in (broadcast, joined)
    )
    assert actual.dtypes == expected.dtypes
    for row, expected_row in zip(
        sorted(actual.collect()), sorted(expected.collect()), strict=True
    ):
        assert row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)


def test_joined_models_break_ties_by_language_order(spark):
    docs = documents(spark, [generate_text(0, 50)] * 2, langs=["b", "a"])
    predictions = identify_languages(docs, fit_languages(docs, max_grams=40))
    assert sorted_rows(predictions.select("lang_pred", "score")) == [("a", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = fit_languages(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["word"]), empty_models).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_models).isEmpty()

"""Check text statistics against plain Python, and the robust fit against NumPy and labels."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_on_whitespace,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.quality import evaluate_quality
from tocsin.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd
from tocsin.sources.records import local_table


def reference_base_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_edge_cases_have_exact_counts_and_use_only_base_rules(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\nx\r\nx\n \n \n<$>",
        half_repeated,
        generate_text(3, 70_000),
    ] * 2
    rows = (
        evaluate_quality(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert reference_base_statistics(text).items() <= row.asDict().items()
        assert row.distance is None and row.kept != row.base_failed
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_match_labels(spark, medium_data):
    docs, labels = (
        queries.read_corpus_table(spark, medium_data, name)
        for name in ("documents", "labels")
    )
    rows = (
        queries.quality_verdicts(spark, medium_data)
        .join(docs, "doc_id")
        .join(labels, "doc_id")
        .toPandas()
    )
    for _, row in rows.iterrows():
        assert reference_base_statistics(row.text).items() <= row.to_dict().items()
    base_passed = rows[~rows.base_failed]
    assert base_passed.kept[base_passed.quality == 1].mean() >= 0.99
    assert base_passed.kept[base_passed.quality == 0].mean() <= 0.05


def test_outliers_are_detected_per_source(cramped):
    tables = [generate_text(n, 60 + n).replace(" ", " | ") for n in range(61)]
    texts = (
        [generate_text(n, 60 + n) for n in range(300)]
        + tables[:60]
        + [tables[60]] * 500
        + [tables[0]]
    )
    sources = [None] * 300 + ["tables"] * 60 + [None] * 500 + ["tiny"]
    rows = (
        evaluate_quality(documents(cramped, texts, sources=sources))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 360 + [False] * 501


def test_mcd_fit_matches_concentration_steps_on_full_group(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 4000)
    points = np.vstack([inliers, rng.normal([6, -7], 1, (700, 2))])
    vectors = local_table(
        spark, [("all", list(x)) for x in points], "scope string, x array<double>"
    )
    (fit,) = fit_mcd(vectors, [0, 0]).rows.collect()

    support = inliers
    for _ in range(30):
        offsets = points - support.mean(axis=0)
        distances = (offsets @ np.linalg.inv(np.cov(support.T)) * offsets).sum(axis=1)
        support = points[np.argsort(distances)[: int(0.75 * len(points))]]
    expected = (
        np.cov(support.T) * 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    )
    whitening = np.reshape(fit.whitening, (2, 2))
    assert fit.centre == pytest.approx(support.mean(axis=0), abs=0.03)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), expected, rtol=0.05
    )

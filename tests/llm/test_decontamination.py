"""Tests for decontamination, using synthetic documents with injected benchmark items."""

import pytest

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.decontamination import find_contamination, flag_contamination
from tocsin.sources.records import local_table

ITEM = generate_text(1000, 40)
OTHER_ITEM = generate_text(1001, 30)
COMMON_WORDS = "of the and to a"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "item_id long, text string")
    )


def test_detects_edited_copies_and_ignores_common_phrases(any_session):
    words = ITEM.split()
    leaked = [
        f"{generate_text(1, 70_000)} {ITEM} {generate_text(2, 5)}",
        ITEM.upper().replace(" ", ",\n"),
        f"{generate_text(3, 110)} {replace_words(ITEM, *range(2, 40, 5))} {generate_text(4, 300)}",
        " ".join([*words[:10], "so", "then", *words[10:18], *words[21:30]]),
        f"{generate_text(5, 50)} {' '.join(words[20:33])} {OTHER_ITEM}",
    ]
    clean = [
        " ".join(words[:6]),
        " ".join(words[::-1]),
        f"{COMMON_WORDS} " * 2000,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*leaked, *clean, leaked[1], leaked[1], "same id, clean text"]
    docs = with_conflicting_columns(
        documents(any_session, texts, ids=[*range(17), 1, None, 1])
    )
    items = [
        (7, ITEM),
        (7, ITEM),
        (8, f"{COMMON_WORDS} {OTHER_ITEM}"),
        (9, None),
        (None, "a"),
        (11, ""),
    ]
    leaks = find_contamination(docs, make_benchmark_df(any_session, items)).cache()

    matches = {(row.doc_id, row.item_id): row for row in leaks.collect()}
    assert matches.keys() == {(0, 7), (1, 7), (2, 7), (3, 7), (4, 7), (4, 8), (None, 7)}
    assert texts[0][matches[0, 7].start : matches[0, 7].end] == ITEM
    assert [matches[n, 7].similarity for n in range(3)] == pytest.approx(
        [1, 1, (64 - 8) / 80]
    )
    flagged = flag_contamination(docs, leaks).select("text", "contaminated").collect()
    assert len(flagged) == len(texts) and all(
        flag == (text in leaked) for text, flag in flagged
    )


def test_detects_reordered_clauses_but_not_one_repeated_clause(spark):
    clauses = [" ".join(ITEM.split()[i : i + 8]) for i in range(0, 40, 8)]
    reordered = ", ".join(reversed(clauses))
    texts = [
        f"{generate_text(1, 30)} {reordered} {generate_text(2, 30)}",
        f"{clauses[1]} " * 6,
    ]
    texts.append(f"{clauses[3]} {generate_text(3, 20)} {clauses[0]}")
    [leak] = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(1, ITEM)])
    ).collect()
    assert leak.doc_id == 0 and texts[0][leak.start : leak.end] == reordered
    assert leak.similarity == pytest.approx((80 - 4) / 80)


def test_detects_edited_copy_with_high_document_frequency(spark):
    texts = [
        f"{generate_text(n, 20)} {replace_words(ITEM, *range(2, 40, 5))}"
        for n in range(500)
    ]
    assert (
        find_contamination(
            documents(spark, texts), make_benchmark_df(spark, [(1, ITEM)])
        ).count()
        == 500
    )


def test_sample_corpus_leaks_match_brute_force_search(spark, small_data):
    docs, items = (
        queries.read_corpus_table(spark, small_data, name).collect()
        for name in ("documents", "benchmark")
    )

    def contains(doc, item):
        return " ".join(item.text.split()) in " ".join(doc.text.split())

    expected = [
        (doc.doc_id, [item.item_id for item in items if contains(doc, item)])
        for doc in docs
    ]
    assert (
        sorted_rows(
            queries.benchmark_leaks(spark, small_data).select("doc_id", "item_ids")
        )
        == expected
    )


@pytest.mark.parametrize("texts, items", [([], [(1, ITEM)]), ([ITEM], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).isEmpty()

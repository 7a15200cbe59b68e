"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm.components import connected_components
from tocsin.llm.near_duplicates import drop_duplicates, find_duplicate_clusters
from tocsin.llm.prefix_filter import find_candidate_pairs
from tocsin.sources.records import local_table


def similar_pairs(texts):
    tokenised = [re.findall(r"\w+", text.lower()) for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenised
    ]
    pairs = itertools.combinations(enumerate(shingle_counts), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if 5 * (a & b).total() >= 4 * (a | b).total()
    }


def reference_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if label == high else label for label in roots]
    return roots


def make_near_duplicate_texts():
    """Generate clusters near the similarity threshold, a sliding-window chain and boilerplate."""
    rng = random.Random(0)
    variants = [
        replace_words(
            generate_text(n % 3, 120), *rng.sample(range(120), rng.randint(1, 3))
        )
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(7, 400).split()[i : i + 100]) for i in range(0, 300, 8)
    ]
    boilerplate = [
        f"{generate_text(8, 60)} {generate_text(100 + n, rng.randint(3, 25))}"
        for n in range(60)
    ]
    repeats = [
        " ".join([generate_text(9, 10)] * n_repeats) for n_repeats in (2, 10, 11)
    ]
    texts = (
        variants
        + chain
        + boilerplate
        + repeats
        + variants[:10]
        + [generate_text(n, 50) for n in range(20, 40)]
    )
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(any_session):
    texts = make_near_duplicate_texts()
    expected = reference_component_roots(len(texts), similar_pairs(texts))
    clusters = find_duplicate_clusters(documents(any_session, texts)).drop("doc_key")
    assert sorted_rows(clusters) == [
        (n, c, expected.count(c), n == c) for n, c in enumerate(expected)
    ]


def test_prefix_filter_prunes_candidates_without_false_negatives(spark):
    texts = make_near_duplicate_texts()
    nodes_df = local_table(
        spark,
        [(n, n % 7, t) for n, t in enumerate(texts)],
        "node long, root long, text string",
    )
    candidates = {
        tuple(sorted(pair)) for pair in find_candidate_pairs(nodes_df, 5, 0.8).collect()
    }
    expected_edges = {(a, b) for a, b in similar_pairs(texts) if a % 7 != b % 7}
    assert expected_edges <= candidates and len(candidates) < len(texts) ** 2 / 40


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " tail",
        long_text[:200_000] + generate_text(2, 40_000),
        "A!",
        "b",
        "b",
        "c",
        "c",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[*range(13), 20, 20, None, None])
    )
    deduped = drop_duplicates(docs, find_duplicate_clusters(docs))
    assert deduped.columns == docs.columns
    assert sorted_rows(deduped.select("doc_id")) == [
        (n,) for n in (None, 0, *range(2, 10), 11, 20)
    ]


def test_deduplicates_empty_input(spark):
    docs = documents(spark, [])
    assert drop_duplicates(docs, find_duplicate_clusters(docs)).isEmpty()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*itertools.pairwise(path), *((99, n) for n in range(50, 99)), (45, 45)]
    expected = [
        (n, root)
        for n, root in enumerate(reference_component_roots(100, edges))
        if n != root
    ]
    assert (
        sorted_rows(
            connected_components(local_table(spark, edges, "a long, b long")).rows
        )
        == expected
    )

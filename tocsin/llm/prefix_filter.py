"""Prefix filtering to find candidate pairs across clusters without an all-pairs comparison.

Shingles are ordered by ascending frequency. Two similar texts must share a shingle in their
prefixes, with enough shingles remaining after the first shared one (Xiao et al., 2008). Texts that
share only boilerplate are never paired, because their unique shingles sort first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.shingles import hash_shingle_occurrences
from tocsin.llm.tasks import Columns, flat_map_chunks
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import materialise_with_stats, materialise

# Prevents floating-point rounding from tightening a bound.
_EPSILON = 1e-9


def find_candidate_pairs(texts: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """Return candidate pairs of nodes ``a`` and ``b`` with different roots.

    ``texts`` must have ``node``, ``root`` and ``text`` columns. The result includes every
    cross-cluster pair with a similarity of at least ``threshold``.
    """
    schema = "shingle long, node long, root long, size int"
    shingles = flat_map_chunks(texts, partial(_explode_shingles, n_words), schema)
    # Shingles unique to one text sort first and cannot match, so they are safe to drop.
    shared_shingles = materialise_with_stats(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = materialise(
        lookup(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("remaining", F.row_number().over(suffix_window))
        .filter(f"remaining >= {threshold - _EPSILON}D * size")
    )
    cross_cluster_shingles = (
        prefixes.groupBy("shingle", "root")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(n, root)).root AS major"),
            F.expr("min(size) AS least"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    # Minimum overlap between similar texts, as a fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    postings = lookup(
        prefixes,
        materialise_with_stats(cross_cluster_shingles.drop("n")),
        ["shingle"],
        "inner",
    )
    postings = postings.filter(f"remaining >= {min_overlap_ratio}D * (size + least)")
    # Exclude each shingle's largest cluster from one side of the self-join to avoid comparing
    # its members with each other.
    b_postings = postings.filter("root <> major").selectExpr(
        "shingle",
        "node AS b",
        "root AS b_root",
        "size AS b_size",
        "remaining AS b_remaining",
    )
    return (
        lookup(postings, materialise_with_stats(b_postings), ["shingle"], "inner")
        .filter("root = major OR root < b_root")
        .filter(
            f"least(remaining, b_remaining) >= {min_overlap_ratio}D * (size + b_size)"
        )
        .selectExpr("node AS a", "b")
        .distinct()
    )


def _explode_shingles(n_words: int, chunk: pa.RecordBatch) -> Columns:
    shingles, text_indices = hash_shingle_occurrences(chunk["text"], n_words)
    # Rows compress much better when sorted by text index.
    shingles = shingles[np.argsort(text_indices)]
    text_indices = np.sort(text_indices)
    return (
        shingles,
        chunk["node"].take(text_indices),
        chunk["root"].take(text_indices),
        np.bincount(text_indices)[text_indices],
    )

"""Cluster exact and near-duplicate documents using banded LSH over DartMinHash signatures.

1. Collapse identical texts into one node. Nodes with a matching signature band share a bucket.
2. Compute the exact similarity between each node and the most central node in its bucket. This
   clusters near duplicates with about one comparison per member, regardless of cluster size.
3. If a bucket's other nodes still span several clusters, use an exact prefix filter to find the
   remaining edges between them. Buckets are never capped or expanded into all pairs.

Only texts that share a bucket with a different text are materialised or compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted, unique_column_name
from tocsin.llm.arrays import lengths_to_offsets, mix64
from tocsin.llm.components import connected_components, merge_roots, map_to_roots
from tocsin.llm.darts import minhash_signatures
from tocsin.llm.identity import join_distinct_texts, document_key, text_digest
from tocsin.llm.prefix_filter import find_candidate_pairs
from tocsin.llm.shingles import weighted_jaccard, weighted_shingles
from tocsin.llm.tasks import (
    Columns,
    with_text_annotations,
    flat_map_chunks,
    sanitise_text,
)
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured, materialise_with_stats, materialise


def find_duplicate_clusters(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_bands: int = 32,
    band_coordinates: int = 7,
) -> DataFrame:
    """Assign every row to a cluster of exact and near duplicates.

    Returns ``doc_id``, ``class_id``, ``class_size`` (row count), ``kept`` and ``doc_key``.

    Two documents match if their texts are identical, or if their count-weighted word shingles have
    a Jaccard similarity of at least ``threshold``, ignoring case, punctuation and whitespace.
    Clusters are the connected components of these matches. A cluster's id is its lowest ``doc_id``,
    and that document is marked ``kept``. Every match is verified. With the default bands, the false
    negative rate is one pair in 2,000 at a similarity of 0.8, and one in a billion at 0.9.

    A text shorter than a shingle counts as one shingle. Texts without words only match identical
    texts, with null treated as empty. Null ids sort last. Rows with the same id and text are one
    document and share a ``doc_key``, which also breaks ties between ids. Other columns are ignored.
    """
    texts = docs.select("doc_id", document_key().alias("doc_key"), sanitise_text())
    texts = texts.withColumn("digest", text_digest())
    compute_buckets = partial(_lsh_buckets, shingle_words, n_bands, band_coordinates)
    hashed_docs = with_text_annotations(
        texts, compute_buckets, "buckets array<long>"
    ).drop("text")
    hashed_docs = materialise(
        hashed_docs.withColumn("row", F.monotonically_increasing_id())
    )

    digest_counts = hashed_docs.groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("n")
    )
    members = lookup(
        hashed_docs,
        materialise_with_stats(digest_counts.filter("n > 1").drop("n")),
        ["digest"],
    )
    members = members.withColumns(
        {"repeated": F.isnotnull("node"), "node": F.coalesce("node", "row")}
    )
    roots = _find_component_roots(
        members.filter("node = row"), texts, shingle_words, threshold
    )
    return _assign_clusters(
        map_to_roots(members.select("doc_id", "doc_key", "node"), roots, "node")
    )


def drop_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per cluster, with all its columns, from the document marked ``kept``."""
    key_col, kept_col, row_number_col = (
        unique_column_name(name, docs.columns)
        for name in ("_doc_key", "_kept", "_number")
    )
    doc_counts = clusters.filter("class_size > 1").groupBy("doc_key", "kept").count()
    # Select the documents to drop, plus retained documents that have duplicate rows.
    duplicate_keys = (
        doc_counts.filter("NOT kept OR count > 1").drop("count").toDF(key_col, kept_col)
    )
    duplicate_keys = materialise_with_stats(duplicate_keys)
    flagged_docs = lookup(
        docs.withColumn(key_col, document_key()), duplicate_keys, [key_col]
    )
    columns = [quoted(name) for name in docs.columns]
    unique_docs = flagged_docs.filter(F.col(kept_col).isNull()).select(columns)
    if duplicate_keys.rows.filter(kept_col).isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy(key_col).orderBy(F.to_json(F.struct(columns)))
    ranked_docs = flagged_docs.filter(kept_col).withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(
        ranked_docs.filter(F.col(row_number_col) == 1).select(columns)
    )


def _lsh_buckets(
    shingle_words: int, n_bands: int, band_coordinates: int, texts: pa.Array
) -> Columns:
    """Hash each signature band to an LSH bucket key. Texts without words get no buckets."""
    signatures = minhash_signatures(
        weighted_shingles(texts, shingle_words), n_bands * band_coordinates
    )
    has_words = np.isfinite(signatures[:, 0])
    bands = signatures[has_words].view(np.uint64).reshape(-1, n_bands, band_coordinates)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for coordinate in range(band_coordinates):
        keys = mix64(keys + bands[:, :, coordinate])
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * n_bands), keys.ravel().view(np.int64)
        )
    ]


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> Measured:
    """Return the component root of each node that is connected to a node with a lower id."""
    postings = nodes.select(
        "node", F.explode("buckets").alias("bucket"), F.hash("digest").alias("lot")
    )
    shared_buckets = materialise_with_stats(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    postings = materialise(lookup(postings, shared_buckets, ["bucket"], "inner"))
    # Score centrality by bucket size: the original text appears in the largest buckets most often.
    centrality = materialise_with_stats(
        postings.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    centres = (
        lookup(postings, centrality, ["node"], "inner")
        .groupBy("bucket")
        .agg(F.expr("max(struct(centrality, lot, node)).node AS centre"))
    )
    centre_pairs = lookup(
        postings, materialise_with_stats(centres), ["bucket"], "inner"
    ).filter("node <> centre")

    candidate_nodes = lookup(
        nodes.select("node", "digest", "repeated"), centrality, ["node"], "semi"
    )
    candidate_texts = materialise_with_stats(
        join_distinct_texts(texts, materialise_with_stats(candidate_nodes)).select(
            "node", "text"
        )
    )
    verify_pairs = partial(
        _filter_similar_pairs, candidate_texts, shingle_words, threshold
    )
    roots = connected_components(
        verify_pairs(centre_pairs.selectExpr("node AS a", "centre AS b").distinct())
    )

    bucket_roots = map_to_roots(
        centre_pairs.selectExpr("bucket", "node", "node AS root"), roots, "root"
    )
    mixed_buckets = bucket_roots.groupBy("bucket").agg(
        F.expr("min(root) < max(root) AS divided")
    )
    mixed_buckets = materialise_with_stats(
        mixed_buckets.filter("divided").select("bucket")
    )
    if not mixed_buckets.n_rows:
        return roots
    unresolved_nodes = (
        lookup(bucket_roots, mixed_buckets, ["bucket"], "semi")
        .select("node", "root")
        .distinct()
    )
    unresolved_texts = lookup(
        candidate_texts.rows,
        materialise_with_stats(unresolved_nodes),
        ["node"],
        "inner",
    )
    edges = verify_pairs(
        find_candidate_pairs(unresolved_texts, shingle_words, threshold)
    )
    cross_cluster_edges = map_to_roots(map_to_roots(edges, roots, "a"), roots, "b")
    return merge_roots(roots, connected_components(cross_cluster_edges))


def _filter_similar_pairs(
    texts: Measured, shingle_words: int, threshold: float, pairs: DataFrame
) -> DataFrame:
    """Keep pairs whose similarity is at least ``threshold``. Key ``b`` may be heavily skewed."""

    def filter_chunk(chunk: pa.RecordBatch) -> Columns:
        is_similar = (
            weighted_jaccard(chunk["text"], chunk["b_text"], shingle_words) >= threshold
        )
        return chunk["a"].filter(is_similar), chunk["b"].filter(is_similar)

    pairs = materialise(pairs)
    b_nodes = materialise_with_stats(pairs.select("b").distinct())
    if not b_nodes.n_rows:
        return pairs
    b_texts = materialise_with_stats(
        lookup(texts.rows.toDF("b", "b_text"), b_nodes, ["b"], "semi")
    )
    pairs_with_a_text = pairs.join(texts.rows.toDF("a", "text"), "a")
    return flat_map_chunks(
        lookup(pairs_with_a_text, b_texts, ["b"], "inner"),
        filter_chunk,
        "a long, b long",
    )


def _assign_clusters(members: DataFrame) -> DataFrame:
    canonical_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")
    )
    clusters = members.groupBy("node").agg(
        canonical_doc["doc_id"].alias("class_id"),
        canonical_doc["doc_key"].alias("leader"),
        F.count("*").alias("class_size"),
    )
    return lookup(
        members, materialise_with_stats(clusters.filter("class_size > 1")), ["node"]
    ).selectExpr(
        "doc_id",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
        "nvl(leader = doc_key, true) AS kept",
        "doc_key",
    )

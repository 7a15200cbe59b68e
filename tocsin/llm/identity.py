"""Hash keys for documents and texts whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` as bytes."""
    return F.unhex(F.sha2("text", 256))


def document_key(*extra_cols: str) -> Column:
    """Return a non-null 16-byte hash key over ``doc_id``, ``text`` and ``extra_cols``."""
    return F.unhex(
        F.md5(
            F.to_json(F.struct("doc_id", F.xxhash64("text").alias("text"), *extra_cols))
        )
    )


def join_distinct_texts(texts: DataFrame, digests: Measured) -> DataFrame:
    """Add the deduplicated ``text`` to each row of ``digests``, joining on ``digest``.

    The ``repeated`` column of ``digests`` flags texts that have duplicates. Only those texts are
    shuffled for deduplication, with at most one copy of each per task.
    """
    joined = lookup(texts.select("digest", "text"), digests, ["digest"], "inner")
    deduplicated = joined.filter("repeated").distinct()
    return joined.filter("NOT repeated").union(deduplicated).drop("repeated")

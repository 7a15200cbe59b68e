"""Token counting with a persistent cache, so each text is encoded once per tokenizer version."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.llm.identity import text_digest
from tocsin.llm.tasks import flat_map_chunks, broadcast_model, sanitise_text
from tocsin.llm.tokenizer_files import TokenizerFile
from tocsin.operators.lookup import lookup, salted_join
from tocsin.sources.scratch import Measured, materialise
from tocsin.sources.store import StoredTable

_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_location: str,
    *,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a cache-hit flag, ``cached``, for each row.

    The cache is keyed by the tokenizer version digest and the normalised text digest. Cache misses
    are deduplicated, encoded and appended to the cache in one atomic write.

    Normalisation replaces nulls with empty strings, repairs invalid UTF-8 and then applies
    ``normalise``. Counts refer to the normalised text; by default, valid text reaches the tokenizer
    unchanged. Ids may be null or duplicated. Texts are never truncated; other columns are ignored.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    version = tokenizer.version()
    cache = StoredTable(docs.sparkSession, cache_location)
    cache.declare(StructType.fromDDL(_CACHE_SCHEMA))

    texts = docs.select(
        "doc_id", F.coalesce(normalise(sanitise_text()), F.lit("")).alias("text")
    )
    texts = texts.withColumn("digest", text_digest())
    doc_digests = materialise(
        texts.selectExpr("doc_id", "digest", "bigint(octet_length(text)) AS n_bytes")
    )
    cached_counts = cache.read().filter(F.col("tokenizer") == version).drop("tokenizer")
    distinct_digests = doc_digests.groupBy("digest").agg(
        (F.count("*") > 1).alias("repeated")
    )
    cache_results = materialise(
        distinct_digests.join(
            cached_counts.dropDuplicates(["digest"]), "digest", "left"
        )
    )

    counts = cache_results.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS cached"
    )
    if not cache_results.filter("n_tokens IS NULL").isEmpty():
        new_counts = _count_text_tokens(
            _select_uncached_texts(texts.drop("doc_id"), cache_results), tokenizer
        )
        cache.append(new_counts.select(F.lit(version).alias("tokenizer"), "*"))
        appended_counts = cache.read(last_writes=1)
        counts = counts.union(
            appended_counts.selectExpr("digest", "n_tokens", "false AS cached")
        )
    docs_with_counts = salted_join(doc_digests, Measured.of(counts), ["digest"])
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _select_uncached_texts(texts: DataFrame, cache_results: DataFrame) -> DataFrame:
    """Return the distinct uncached texts, shuffling only duplicated texts for deduplication.

    Texts that occur once are selected by a semi join on their digests or an anti join on all other
    digests, whichever set is smaller.
    """

    def select_digests(condition: str) -> Measured:
        return Measured.of(cache_results.filter(condition).select("digest"))

    is_unique_miss = "n_tokens IS NULL AND NOT repeated"
    join_options = (select_digests(is_unique_miss), "semi"), (
        select_digests(f"NOT ({is_unique_miss})"),
        "anti",
    )
    filter_digests, join_type = min(join_options, key=lambda option: option[0].n_rows)
    duplicates = lookup(
        texts, select_digests("n_tokens IS NULL AND repeated"), ["digest"], "semi"
    )
    return lookup(texts, filter_digests, ["digest"], join_type).unionByName(
        duplicates.distinct()
    )


def _count_text_tokens(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    tokenizer_bc = broadcast_model(texts.sparkSession, tokenizer)
    return flat_map_chunks(
        texts,
        lambda chunk: (chunk["digest"], tokenizer_bc.value.count(chunk["text"])),
        "digest binary, n_tokens long",
    )

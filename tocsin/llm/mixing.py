"""Mix sources to target weights using only DataFrame operations.

1. Each source gets a word quota. Its documents are concatenated in a seeded order, repeated for
   each epoch, and the resulting stream is split into blocks up to the quota.
2. A binary tree over the shards splits the block quotas. Each node assigns half of its blocks to
   each child, and a multivariate hypergeometric draw determines how many come from each source.
   Shard composition therefore matches a global shuffle, without any task processing all blocks.
3. Each shard takes its own range of each source's permuted blocks and shuffles their documents.

The plan uses only ids and sizes. Text is not shuffled until the plan is applied.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted, unique_column_name
from tocsin.llm.hypergeometric import let, multivariate_hypergeometric, total
from tocsin.llm.identity import document_key
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import N_BEFORE, running_total
from tocsin.sources.scratch import Measured, materialise_with_stats, materialise

# Approximate number of documents per sort bucket, regardless of source size.
_BUCKET_DOCS = 128
# Number of tree levels to expand between repartitions of the nodes.
_LEVELS_PER_STAGE = 8
# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """The documents and shard assignments of a mix, as two tables with join key ``doc_key``.

    ``documents`` has one row per document: ``doc_id``, ``size`` in words, and the ``source_size``
    and ``target`` of its source. ``placements`` has one row per copy in the mix: its ``shard``,
    ``position`` within the shard, ``epoch``, and the number of words ``taken``. That equals the
    document size, except for each source's last copy, where it is capped to meet the quota.
    """

    documents: DataFrame
    placements: DataFrame


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.nvl(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 128,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated by ``source`` and ``weight``.

    Each target is capped at ``max_epochs`` times the source size; the excess is redistributed to
    the other sources by weight. Each source contributes exactly its target, rounded to a whole
    word. Shard sizes differ by at most one block and never exceed ``shard_blocks``. The plan is
    deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are never sampled. Rows are deduplicated on id, source and text; ids may otherwise be
    null or duplicated. Multiple weights for a source are summed. Empty input gives an empty plan.
    """
    doc_sizes = materialise(
        docs.select(
            document_key("source").alias("doc_key"),
            "doc_id",
            _source_key(),
            word_count(F.col("text")).alias("size"),
        ).distinct()
    )
    sources = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    documents = lookup(doc_sizes, sources, ["source_key"])
    copies = _expand_epochs(
        documents.filter("size > 0 AND quota > 0"), max_epochs, seed
    )
    # Blocks are exploded from one row, so Spark would underestimate their size and broadcast them.
    blocks = _assign_blocks_to_shards(
        sources.rows, block_words, shard_blocks, seed
    ).hint("merge")
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("doc_key", "epoch", F.lit(seed)), "doc_key", "epoch"
    )
    placements = (
        copies.withColumn("block", F.expr(f"start div {block_words}"))
        .join(blocks, ["source_key", "block"])
        .withColumn("position", F.row_number().over(shuffle_window) - 1)
    )
    return MixPlan(
        documents.select("doc_key", "doc_id", "size", "source_size", "target"),
        placements.select("doc_key", "shard", "position", "epoch", "taken"),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Join documents to the plan: one row per placement, partitioned by shard and sorted within it."""
    placement_cols = [name for name in plan.placements.columns if name != "doc_key"]
    docs = docs.drop(*placement_cols)
    join_key, duplicate_col = (
        unique_column_name(name, docs.columns) for name in ("_doc_key", "_copy")
    )
    placements = materialise_with_stats(
        plan.placements.withColumnRenamed("doc_key", join_key)
    )
    mixed = lookup(
        docs.withColumn(join_key, document_key("source")),
        placements,
        [join_key],
        "inner",
    )
    # Sorting a shard makes duplicate rows of a document adjacent; keep only the first.
    shard_window = Window.partitionBy("shard").orderBy("position")
    is_duplicate = F.lag("position").over(shard_window).eqNullSafe(F.col("position"))
    columns = [*map(quoted, docs.columns), *placement_cols]
    return (
        mixed.withColumn(duplicate_col, is_duplicate)
        .filter(~F.col(duplicate_col))
        .select(columns)
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null string for use as a join key."""
    return F.expr("nvl(concat('=', string(source)), '') AS source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> Measured:
    """Compute ``n_docs``, ``source_size``, ``target`` and ``quota`` (rounded target) per source."""
    totals = doc_sizes.groupBy("source_key").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    source_weights = weights.filter("weight > 0").groupBy(_source_key()).agg(weight)
    sources = materialise(
        totals.join(source_weights, "source_key", "left").fillna(0.0, "weight")
    )

    # Water-filling: raise the words per unit of weight until uncapped sources absorb the remainder.
    capacity = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= capacity
        sums = map(
            F.sum,
            (
                "source_size",
                F.when(is_capped, capacity),
                F.when(~is_capped, F.col("weight")),
            ),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    targets = sources.withColumn("target", F.least(F.col("weight") * scale, capacity))
    return materialise_with_stats(
        targets.withColumn("quota", F.round("target").cast("long"))
    )


def _expand_epochs(documents: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one row per document and ``epoch`` whose ``start`` offset is within the source quota."""
    n_buckets = F.ceil(F.col("n_docs") / _BUCKET_DOCS)
    bucketed = documents.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_key", F.lit(seed)), n_buckets)
    )
    bucket_keys = ["source_key", "bucket"]
    sizes = materialise_with_stats(
        bucketed.groupBy(bucket_keys).agg(F.sum("size").alias("n_words"))
    )
    offsets = running_total(sizes, ["bucket"], F.col("n_words"), ["source_key"])
    bucket_window = Window.partitionBy(bucket_keys).orderBy(
        F.xxhash64(F.lit(seed), "doc_key"), "doc_key"
    )
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn(
            "offset",
            F.col(N_BEFORE) + F.sum("size").over(bucket_window) - F.col("size"),
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .filter("start < quota")
        .selectExpr(
            "doc_key",
            "source_key",
            "epoch",
            "start",
            "least(size, quota - start) AS taken",
        )
    )


def _assign_blocks_to_shards(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source.

    Each tree node is a row holding a range of shards and one slot range for each of its sources.
    """
    quotas = sources.filter("quota > 0").withColumn(
        "n_blocks", F.ceil(F.col("quota") / block_words)
    )
    n_shards = max(
        1, math.ceil((quotas.agg(F.sum("n_blocks")).first()[0] or 0) / shard_blocks)
    )
    all_slots = "struct(source_key, n_blocks, 0L AS first, n_blocks AS n)"
    nodes = quotas.selectExpr(
        "0L AS shard",
        f"{n_shards}L AS n_shards",
        f"sort_array(collect_list({all_slots})) AS slots",
    )
    children = F.inline(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(1 << level, n_shards >> _LEVELS_PER_STAGE) + 1, "shard"
            )
    shift = F.xxhash64("source_key", F.lit(seed))
    permuted = F.pmod(
        F.col("slot").cast("decimal(18, 0)") * _PRIME + shift, F.col("n_blocks")
    )
    return (
        nodes.select("shard", F.inline("slots"))
        .withColumn("slot", F.expr("explode(sequence(first, first + n - 1))"))
        .select("source_key", permuted.cast("long").alias("block"), "shard")
    )


def _split_node(seed: int) -> Column:
    """Return an array of a node's two children, or of the node itself if it covers one shard."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    slots = F.col("slots")
    half = F.shiftright(n_shards, 1)

    def make_node(first_shard: Column, count: Column, ranges: Column) -> Column:
        non_empty = F.filter(ranges, lambda span: span.n > 0)
        return F.struct(
            first_shard.alias("shard"),
            count.alias("n_shards"),
            non_empty.alias("slots"),
        )

    def make_children(left_counts: Column) -> Column:
        left = F.zip_with(slots, left_counts, lambda span, n: span.withField("n", n))
        right = F.zip_with(
            slots,
            left_counts,
            lambda span, n: span.withField("first", span.first + n).withField(
                "n", span.n - n
            ),
        )
        return F.array(
            make_node(shard, half, left),
            make_node(shard + half, n_shards - half, right),
        )

    n_left = let(
        total(slots.n),
        lambda n: F.floor(n / n_shards) * half + F.least(n % n_shards, half),
    )
    left_counts = multivariate_hypergeometric(
        slots.n, n_left, F.xxhash64(F.lit(seed), shard, n_shards)
    )
    return F.when(half > 0, let(left_counts, make_children)).otherwise(
        F.array(make_node(shard, n_shards, slots))
    )

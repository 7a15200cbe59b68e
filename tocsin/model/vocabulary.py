"""Vocabularies for ordinal encoding of categorical columns.

A vocabulary stays in a DataFrame from fitting through scoring. The long tail of cities grows with
the data, so it is never collected to the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin import settings
from tocsin.functions.sql_text import quoted
from tocsin.operators.cleaning import fill_unknown
from tocsin.operators.counting import count_by, descending_order, sum_by
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import RANK, with_rank
from tocsin.schema import CATEGORIES, TARGET, UNKNOWN
from tocsin.sources.scratch import Measured, checkpoint, estimate_row_bytes

CODED_COLUMNS = (*CATEGORIES, TARGET)
# Identifies the model a row belongs to when multiple models are fitted together.
MODEL_NO = "model_no"
# Training rows use this array column instead, listing every model trained on the row.
MODEL_NOS = "model_nos"

# Maximum label length to broadcast when a vocabulary is too large to broadcast in full. Each
# broadcast entry is then smaller than twice this size.
_SHORT_LABEL_BYTES = 64


def code_column(name: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{name}_index"


@dataclass(frozen=True)
class Vocabulary:
    """Label-to-index mappings for the categorical columns of one or more models.

    ``entries`` has ``feature``, ``label`` and ``code`` columns, plus ``model_no`` for multiple
    models. ``sizes`` is the label count per feature. ``n_bytes`` is the estimated size per feature,
    used to decide whether to broadcast. ``n_models`` is an upper bound on the number of models.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    n_bytes: Mapping[str, int]
    n_models: int = 1

    @classmethod
    def of(cls, entries_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from its entries, computing their size statistics."""
        model_no = F.col(MODEL_NO) if MODEL_NO in entries_df.columns else F.lit(0)
        stats_df = entries_df.groupBy("feature").agg(
            F.count("*").alias("size"),
            F.sum(estimate_row_bytes(entries_df)).alias("n_bytes"),
            (F.max(model_no) - F.min(model_no) + 1).alias("n_models"),
        )
        feature_stats = stats_df.collect()
        return cls(
            entries_df,
            {row.feature: row.size for row in feature_stats},
            defaultdict(int, {row.feature: row.n_bytes for row in feature_stats}),
            max((row.n_models for row in feature_stats), default=1),
        )

    @property
    def scope(self) -> list[str]:
        """The key columns that identify each model's entries; empty for a single model."""
        return [MODEL_NO] if MODEL_NO in self.entries.columns else []

    def size(self, feature: str) -> int:
        """Return the label count, which for a single model is also the index of unseen values."""
        return self.sizes.get(feature, 0)

    def per_model(self) -> dict[int, "Vocabulary"]:
        """Split a vocabulary fitted for a small batch of models into one per model."""
        sizes = defaultdict(dict)
        for model_no, feature, size in (
            self.entries.groupBy(MODEL_NO, "feature").count().collect()
        ):
            sizes[model_no][feature] = size
        entry_dfs = {
            n: self.entries.filter(F.col(MODEL_NO) == n).drop(MODEL_NO) for n in sizes
        }
        return {
            model_no: Vocabulary(entry_dfs[model_no], sizes[model_no], self.n_bytes)
            for model_no in sizes
        }


def label_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per ``feature`` and ``label`` in one scan, with nulls as ``Unknown``."""
    filled_df = fill_unknown(
        df.selectExpr(*by, *(f"string({name}) AS {name}" for name in columns))
    )
    unpivoted_df = filled_df.unpivot(list(by), list(columns), "feature", "label")
    return count_by(unpivoted_df, *by, "feature", "label")


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str] = CODED_COLUMNS, *, per_model: bool = False
) -> Vocabulary:
    """Index each column's values from 0 by descending count ``n``, breaking ties by code point.

    With ``per_model``, each model's vocabulary is fitted on the rows that list it in ``model_nos``.
    Rows are aggregated before exploding by model, so each row is still counted only once.
    """
    scope = [MODEL_NO] if per_model else []
    counts = label_counts(df, columns, [MODEL_NOS] if per_model else [])
    if per_model:
        exploded_df = counts.withColumn(MODEL_NO, F.explode(MODEL_NOS))
        counts = sum_by(exploded_df, [MODEL_NO, "feature", "label"], ["n"])
    vocab = Vocabulary.of(checkpoint(counts))
    counts = Measured(
        vocab.entries, sum(vocab.sizes.values()), sum(vocab.n_bytes.values())
    )
    ranked_df = with_rank(
        counts, descending_order("n", "label"), by=[*scope, "feature"]
    )
    entries_df = ranked_df.selectExpr(
        *scope, "feature", "label", f"{RANK} - 1 AS code", "n"
    )
    return replace(vocab, entries=checkpoint(entries_df))


def encode_with_unseen(
    df: DataFrame, vocabulary: Vocabulary, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add ``<name>_index`` for each column, encoding unseen values as the vocabulary size."""
    if not vocabulary.scope:
        return _encode(
            df, vocabulary, {name: str(vocabulary.size(name)) for name in columns}
        )
    counts_sql = ", ".join(f"int(count_if(feature = '{name}'))" for name in columns)
    sizes_df = vocabulary.entries.groupBy(MODEL_NO).agg(
        F.expr(f"array({counts_sql}) AS _sizes")
    )
    joined_df = lookup(df, sizes_df, [MODEL_NO], max_bytes=128 * vocabulary.n_models)
    fallbacks = {name: f"_sizes[{i}], 0" for i, name in enumerate(columns)}
    return _encode(joined_df, vocabulary, fallbacks).drop("_sizes")


def encode_categories(
    df: DataFrame, vocabulary: Vocabulary, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Add ``<name>_index`` for each column, failing the job on an unseen value."""
    error_exprs = {
        name: f"raise_error(concat('Unseen {name}: ', _{name}))" for name in columns
    }
    return _encode(df, vocabulary, error_exprs)


def count_unseen(vocabulary: Vocabulary, columns: Sequence[str] = CATEGORIES) -> Column:
    """Count the unseen values in each row encoded by :func:`encode_with_unseen`."""
    return F.expr(
        " + ".join(f"int({code_column(c)} = {vocabulary.size(c)})" for c in columns)
    )


def _encode(
    df: DataFrame, vocabulary: Vocabulary, fallbacks: Mapping[str, str]
) -> DataFrame:
    """Look up each column's index, using its fallback SQL expression for unseen values.

    If a vocabulary is too large to broadcast in full, its most frequent values (the lowest indices)
    are still broadcast. Only the few unmatched rows need a shuffle join against the long tail.
    """
    broadcast_limit = settings.broadcast_bytes(df.sparkSession)
    oversized_columns = [
        name for name in fallbacks if vocabulary.n_bytes[name] > broadcast_limit
    ]
    n_frequent = broadcast_limit // (2 * _SHORT_LABEL_BYTES * vocabulary.n_models)
    is_frequent = f"code < {n_frequent} AND octet_length(label) <= {_SHORT_LABEL_BYTES}"

    def join_codes(
        input_df: DataFrame, name: str, predicate: str, max_bytes: int | None
    ) -> DataFrame:
        entries_df = vocabulary.entries.filter(f"feature = '{name}' AND {predicate}")
        codes_df = entries_df.selectExpr(
            *vocabulary.scope, f"label AS _{name}", f"int(code) AS _{name}_code"
        )
        return lookup(
            input_df, codes_df, [*vocabulary.scope, f"_{name}"], max_bytes=max_bytes
        )

    join_key_exprs = (
        f"nvl(string({name}), '{UNKNOWN}') AS _{name}" for name in fallbacks
    )
    encoded_df = df.selectExpr("*", *join_key_exprs)
    for name in fallbacks:
        encoded_df = join_codes(
            encoded_df,
            name,
            is_frequent if name in oversized_columns else "true",
            broadcast_limit,
        )
    if oversized_columns:
        is_unmatched = F.expr(
            " OR ".join(f"_{name}_code IS NULL" for name in oversized_columns)
        )
        unmatched_df = encoded_df.filter(is_unmatched).drop(
            *(f"_{name}_code" for name in oversized_columns)
        )
        for name in oversized_columns:
            unmatched_df = join_codes(unmatched_df, name, "true", None)
        encoded_df = encoded_df.filter(~is_unmatched).unionByName(unmatched_df)
    passthrough_columns = [
        name for name in df.columns if name not in map(code_column, fallbacks)
    ]
    return encoded_df.selectExpr(
        *map(quoted, passthrough_columns),
        *(
            f"coalesce(_{name}_code, {fallback}) AS {code_column(name)}"
            for name, fallback in fallbacks.items()
        ),
    )

"""Quality filtering: two fixed rules, then robust outlier detection per language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.robust_covariance import chi_square_quantile, fit_mcd, squared_distance
from tocsin.llm.text_statistics import STATISTICS, text_statistics
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import materialise_with_stats, materialise

# Maps each feature expression to its standard deviation floor. Square roots stabilise the variance
# of proportions. Most prose has no symbols or repeats, so without a floor a single occurrence would
# give an infinite distance. Length is excluded: a long text is no worse than a short one.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(1 - n_letters / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
# A document's grouping keys, most specific first, encoded as non-null strings.
_SCOPES = "array(to_json(array(lang, source)), to_json(array(lang)), '[]')"


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.9999,
    support: float = 0.75,
    min_group_docs: int = 50,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts), or if more than ``max_repeat_percent`` of its words are repeated. A minimum covariance
    determinant model is fitted to the remaining texts per ``lang`` and ``source``, using only the
    most concentrated ``support`` fraction of each group. ``distance`` is the Mahalanobis distance
    under that model. A text is ``kept`` if it is within the radius that contains ``coverage`` of a
    normal distribution.

    A null language or source forms its own group. Feature vectors are deduplicated before fitting
    so that duplicates cannot bias the model. Groups with fewer than ``min_group_docs`` documents
    fall back to the language model, then to the global model. If there are too few documents even
    for that, ``distance`` is null and only the base rules apply. Other columns are ignored.
    """
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    doc_stats = materialise(
        text_statistics(docs.select("doc_id", *group_cols, "text")).drop("text")
    )
    base_failed_sql = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    doc_features = doc_stats.selectExpr(
        "doc_id",
        *STATISTICS,
        f"{base_failed_sql} AS base_failed",
        f"IF({base_failed_sql}, NULL, array({', '.join(FEATURES)})) AS x",
        f"{_SCOPES} AS scopes",
    )
    vectors = doc_features.filter("NOT base_failed").select(
        F.explode("scopes").alias("scope"), "x", "n_words"
    )
    floors = list(FEATURES.values())
    models = fit_mcd(
        materialise(vectors.distinct()),
        floors,
        support=support,
        min_rows=min_group_docs,
    )

    candidate_scopes = doc_features.select("scopes").distinct()
    candidate_scopes = candidate_scopes.selectExpr(
        "scopes[0] AS own", "posexplode(scopes) AS (breadth, scope)"
    )
    most_specific_models = (
        lookup(candidate_scopes, models, ["scope"], "inner")
        .groupBy("own")
        .agg(F.min(F.struct("breadth", "centre", "whitening")).alias("fit"))
        .select("own", "fit.centre", "fit.whitening")
    )
    docs_with_model = lookup(
        doc_features.withColumn("own", F.get("scopes", 0)),
        materialise_with_stats(most_specific_models),
        ["own"],
    )
    distance = F.sqrt(squared_distance(len(FEATURES))).alias("distance")
    max_distance = chi_square_quantile(coverage, len(FEATURES)) ** 0.5
    return docs_with_model.select(
        "doc_id", *STATISTICS, "base_failed", distance
    ).withColumn(
        "kept", F.expr(f"NOT base_failed AND nvl(distance <= {max_distance}D, true)")
    )

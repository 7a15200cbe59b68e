"""Frequency-based anomaly detection against a learned profile of typical incidents.

Each incident has several *aspects*, each a value conditioned on a context: weapon given attack
type, fatalities given weapon, and so on. The profile counts how often each value occurs in each
context. An aspect's *surprisal* is the negative log of the fraction of incidents in that context
whose value is at least as rare. This makes aspects comparable: a rare value scores low in a context
where rare values are common. An incident's score is its maximum surprisal, and the corresponding
aspect is reported as the alert reason.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import isolate_codegen
from tocsin.functions.parsing import measure_or_zero_sql
from tocsin.model.classifier import ModelError, array_argmax
from tocsin.model.storage import current_folder, read_model_table, save_tables
from tocsin.operators.counting import count_by
from tocsin.operators.lookup import lookup
from tocsin.operators.splitting import train_test_split
from tocsin.schema import TARGET
from tocsin.sources.records import local_table
from tocsin.sources.scratch import Measured, checkpoint_with_stats

SCORE = "anomaly_score"


def _log_bucket_sql(column: str) -> str:
    """Return SQL that groups similar counts into log-scale buckets: 0, 1-2, 3-6, 7-14, etc."""
    return f"string(floor(log2(1 + {measure_or_zero_sql(column)})))"


# (value, context) for each aspect. Dates and cities are excluded because unseen values are normal.
ASPECTS = {
    "country": ("country_txt", "''"),
    "attack_type": (TARGET, "''"),
    "region_for_country": ("region_txt", "country_txt"),
    "nationality_for_country": ("natlty1_txt", "country_txt"),
    "weapon_for_attack_type": ("weaptype1_txt", TARGET),
    "target_for_attack_type": ("targtype1_txt", TARGET),
    "killed_for_weapon": (_log_bucket_sql("nkill"), "weaptype1_txt"),
    "wounded_for_weapon": (_log_bucket_sql("nwound"), "weaptype1_txt"),
}


@dataclass(frozen=True)
class AnomalyProfile:
    """A surprisal lookup table and the ``threshold`` above which a score is anomalous.

    ``surprises`` has the columns ``aspect``, ``context``, ``value`` and ``surprise``. A null
    ``value`` is the fallback for values not seen in that context.
    """

    surprises: Measured
    threshold: float


def fit_anomaly_profile(
    incidents: DataFrame, alert_rate: float = 0.005
) -> AnomalyProfile:
    """Fit a profile on 80% of the incidents and calibrate its threshold on the remaining 20%.

    About ``alert_rate`` of new incidents from the same distribution will be flagged.
    """
    train_df, holdout_df = train_test_split(incidents)
    profile = AnomalyProfile(
        checkpoint_with_stats(_compute_surprisals(train_df)), threshold=0.0
    )
    quantile = F.percentile_approx(SCORE, 1 - alert_rate, round(50 / alert_rate))
    (threshold,) = score_anomalies(holdout_df, profile).agg(quantile).first()
    if threshold is None or not profile.surprises.n_rows:
        raise ModelError("There are too few incidents to learn what is usual")
    return replace(profile, threshold=threshold)


def score_anomalies(incidents: DataFrame, profile: AnomalyProfile) -> DataFrame:
    """Add ``anomaly_score`` and ``reason``. Null values and unknown contexts have surprisal 0."""
    value_exprs = []
    lookup_hashes = {}
    surprisal_exprs = []
    for aspect, (value, context) in ASPECTS.items():
        seen_col = f"_{aspect}_seen"
        unseen_col = f"_{aspect}_unseen"
        value_exprs.append(f"{value} AS _{aspect}")
        lookup_hashes[seen_col] = isolate_codegen(
            _lookup_hash_sql(f"'{aspect}'", context, f"_{aspect}")
        )
        lookup_hashes[unseen_col] = isolate_codegen(
            _lookup_hash_sql(f"'{aspect}'", context, "string(NULL)")
        )
        surprisal_exprs.append(
            f"IF(_{aspect} IS NULL, 0D, coalesce({seen_col}, {unseen_col}, 0D))"
        )
    key_exprs = (
        f"{hash_expr} AS {column}_key" for column, hash_expr in lookup_hashes.items()
    )
    df = incidents.selectExpr("*", *value_exprs).selectExpr("*", *key_exprs)

    # With 64-bit hashes as join keys, all lookups share one compact table that is broadcast once.
    surprisals = profile.surprises
    lookup_df = surprisals.rows.selectExpr(
        _lookup_hash_sql("aspect", "context", "value"), "surprise"
    )
    for column in lookup_hashes:
        aliased_lookup_df = lookup_df.toDF(f"{column}_key", column)
        df = lookup(
            df, aliased_lookup_df, [f"{column}_key"], max_bytes=surprisals.n_bytes
        )
    return df.withColumn(
        "_surprises", F.expr(f"array({', '.join(surprisal_exprs)})")
    ).select(
        *incidents.columns,
        F.array_max("_surprises").alias(SCORE),
        F.get(F.lit(list(ASPECTS)), array_argmax("_surprises")).alias("reason"),
    )


def save_profile(profile: AnomalyProfile, location: str) -> None:
    """Save a profile to ``location``, replacing any previous version."""
    surprisals_df = profile.surprises.rows
    threshold_df = local_table(
        surprisals_df.sparkSession, [(profile.threshold,)], "threshold double"
    )
    save_tables({"surprises": surprisals_df, "threshold": threshold_df}, location)


def load_profile(spark: SparkSession, location: str) -> AnomalyProfile:
    """Load a profile saved by :func:`save_profile`."""
    folder = current_folder(spark, location)
    (threshold,) = read_model_table(spark, folder, "threshold").first()
    return AnomalyProfile(
        Measured.of(read_model_table(spark, folder, "surprises")), threshold
    )


def _lookup_hash_sql(aspect: str, context: str, value: str) -> str:
    return f"xxhash64({aspect}, isnull({context}), {context}, {value})"


def _compute_surprisals(incidents: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {value}, {context}" for name, (value, context) in ASPECTS.items()
    )
    aspects = incidents.selectExpr(
        f"stack({len(ASPECTS)}, {stack_args}) AS (aspect, value, context)"
    )
    counts = checkpoint_with_stats(
        count_by(aspects, "aspect", "context", "value").dropna()
    )

    # A context with N incidents has at most sqrt(2N) distinct counts, so these windows stay small.
    context_window = Window.partitionBy("aspect", "context")
    frequency_stats = (
        counts.rows.groupBy("aspect", "context", "n")
        .agg(F.sum("n").alias("mass"))
        .withColumns(
            {
                "as_rare": F.sum("mass").over(context_window.orderBy("n")),
                "total": F.sum("mass").over(context_window),
                "seen_once": F.sum(F.expr("IF(n = 1, mass, 0)")).over(context_window),
            }
        )
    )
    surprisal_by_count = frequency_stats.selectExpr(
        "aspect", "context", "n", "ln((total + 1) / (as_rare + 1)) AS surprise"
    )
    seen_df = lookup(
        counts.rows,
        surprisal_by_count,
        ["aspect", "context", "n"],
        max_bytes=counts.n_bytes,
    )
    # Good-Turing estimate: unseen values occur about as often as values seen exactly once.
    unseen_df = frequency_stats.selectExpr(
        "aspect", "context", "ln((total + 1) / (seen_once + 0.5D)) AS surprise"
    )
    return seen_df.drop("n").unionByName(unseen_df.distinct(), allowMissingColumns=True)

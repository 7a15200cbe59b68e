"""Training jobs. Each fits on the ``train`` split, saves the model and predicts both splits."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.model.classifier import Model, score
from tocsin.model.evaluation import accuracy
from tocsin.model.family import predict_with_family
from tocsin.model.mllib_stages import export_stages, import_stages
from tocsin.model.storage import (
    current_folder,
    load_family,
    read_model_table,
    save_family,
    save_model,
)
from tocsin.model.training import TrainingOptions, TrainingSet, fit_classifier
from tocsin.model.tree import TreeOptions, fit_tree, predict_with_tree, save_tree
from tocsin.model.vocabulary import MODEL_NO, MODEL_NOS, Vocabulary
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.operators.counting import count_by
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import RANK, with_rank
from tocsin.operators.splitting import TEST, TRAIN, filter_split, with_split
from tocsin.schema import FEATURES, TARGET, UNKNOWN
from tocsin.sources.scratch import Measured, checkpoint_with_stats, materialise
from tocsin.sources.tables import Source, read_input

# Options for which rows the category encodings and feature scales are fitted on.
FIT_ON = ("train", "all")
REGIONS = "model_regions"

_SHARED_MODEL = 0
_REGION = f"nvl(string(region_txt), '{UNKNOWN}')"
# Maximum number of regional models held in memory and fitted in the same passes over the data.
_MODELS_AT_ONCE = 64


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training job.

    ``predictions`` holds the labelled incidents with their ``split`` and ``predicted_label``.
    ``classifier`` is the model that produced them, if it is a single logistic regression.
    """

    predictions: DataFrame
    classifier: Model | None = None

    @cached_property
    def test_accuracy(self) -> float | None:
        """Accuracy on the test split, or ``None`` if the split is empty."""
        return accuracy(filter_split(self.predictions, TEST)).first().accuracy

    def summary(self) -> str:
        """Return a one-line summary of the run."""
        if self.test_accuracy is None:
            return "No incident was held out, so the accuracy is unknown"
        return f"Held-out accuracy: {self.test_accuracy:.4f}"


def read_labelled(spark: SparkSession, source: Source, input_format: str) -> DataFrame:
    """Read the labelled incidents from ``source``, prepared for repeated scans."""
    return drop_unlabeled(read_input(spark, source, input_format, scanned_often=True))


def train(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    input_format: str = "parquet",
    options: TrainingOptions = TrainingOptions(),
    fit_on: str = "train",
    stages: str | None = None,
) -> TrainingRun:
    """Train the logistic regression and save it at ``model``, replacing any existing model.

    With ``fit_on="all"``, the category encodings and feature scales, but not the weights, are also
    fitted on the test rows. If ``stages`` is set, the model is also exported there for services
    that load MLlib stages, and the exported copy is reloaded and used for evaluation.
    """
    if fit_on not in FIT_ON:
        raise ValueError(f"fit_on must be one of {FIT_ON}, not {fit_on!r}")
    rows = with_split(read_labelled(spark, source, input_format))
    if fit_on == "all":
        classifier = (
            TrainingSet.prepare(rows)
            .restricted_to(filter_split(rows, TRAIN))
            .fit(options)[0]
        )
    else:
        classifier = fit_classifier(filter_split(rows, TRAIN), options)
    save_model(classifier, model)
    if stages:
        classifier = import_stages(spark, export_stages(classifier, stages))
    return TrainingRun(score(rows, classifier), classifier)


def import_model(spark: SparkSession, source: str, model: str) -> None:
    """Convert the MLlib stage directories at ``source`` into a model that the jobs can load.

    Nothing is written if a directory is missing or the stages are incompatible.
    """
    save_model(import_stages(spark, source), model)


def train_tree(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    input_format: str = "parquet",
    growth: TreeOptions = TreeOptions(),
) -> TrainingRun:
    """Train the decision tree, which treats categories as unordered, and save it at ``model``."""
    rows = with_split(read_labelled(spark, source, input_format))
    tree = fit_tree(filter_split(rows, TRAIN), growth)
    save_tree(tree, model)
    return TrainingRun(predict_with_tree(rows, tree))


def train_per_region(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    input_format: str = "parquet",
    min_rows: int = 500,
) -> TrainingRun:
    """Train a model per region with at least ``min_rows`` training rows, plus a shared fallback.

    Models are fitted in groups to support any number of regions. Rows are never partitioned by
    region, so a skewed region stays distributed across the cluster. In the predictions,
    ``own_model`` flags rows whose region has a dedicated model.
    """
    rows = with_split(read_labelled(spark, source, input_format))
    train_rows = filter_split(rows, TRAIN).select(TARGET, *FEATURES)
    eligible = count_by(train_rows, F.expr(f"{_REGION} AS region")).filter(
        F.col("n") >= min_rows
    )
    regions = checkpoint_with_stats(
        with_rank(checkpoint_with_stats(eligible), ["region"]).selectExpr(
            "region", f"{RANK} AS {MODEL_NO}"
        )
    )
    groups = _fit_regional_models(
        _assign_region_models(train_rows, regions), regions.n_rows + 1
    )
    save_family(spark, groups, model, {REGIONS: regions.rows})
    return TrainingRun(predict_by_region(rows, model))


def predict_by_region(incidents: DataFrame, model: str) -> DataFrame:
    """Add ``own_model`` and ``predicted_label`` using the models from :func:`train_per_region`."""
    spark = incidents.sparkSession
    model_dir = current_folder(spark, model)
    routed = _assign_region_models(
        incidents, Measured.of(read_model_table(spark, model_dir, REGIONS))
    )
    return predict_with_family(routed, load_family(spark, model_dir)).drop(MODEL_NO)


def _fit_regional_models(
    routed: DataFrame, n_models: int
) -> Iterator[tuple[Vocabulary, Mapping[int, Model]]]:
    """Fit the models in groups, yielding each group's vocabulary and models.

    The first group includes the shared model, which needs all rows. The remaining groups read only
    their own partitions.
    """

    def fit_group(
        rows: DataFrame, model_nos_expr: str
    ) -> tuple[Vocabulary, Mapping[int, Model]]:
        training_set = TrainingSet.prepare(
            rows.withColumn(MODEL_NOS, F.expr(model_nos_expr))
        )
        return training_set.vocabulary, training_set.fit()

    routed = routed.withColumn("group_no", F.expr(f"{MODEL_NO} div {_MODELS_AT_ONCE}"))
    with_regional = f"array({_SHARED_MODEL}, {MODEL_NO})"
    shared_only = f"array({_SHARED_MODEL})"
    yield fit_group(
        routed, f"IF(own_model AND group_no = 0, {with_regional}, {shared_only})"
    )
    if n_models > _MODELS_AT_ONCE:
        remaining = materialise(
            routed.filter("group_no > 0"), partition_by=["group_no"]
        )
        for group_no in range(1, (n_models - 1) // _MODELS_AT_ONCE + 1):
            yield fit_group(
                remaining.filter(F.col("group_no") == group_no), f"array({MODEL_NO})"
            )


def _assign_region_models(rows: DataFrame, regions: Measured) -> DataFrame:
    region_models = regions.rows.withColumnRenamed("region", "_region")
    keyed = rows.withColumn("_region", F.expr(_REGION))
    routed = lookup(keyed, region_models, ["_region"], max_bytes=regions.n_bytes).drop(
        "_region"
    )
    return routed.withColumn("own_model", F.isnotnull(MODEL_NO)).fillna(
        {MODEL_NO: _SHARED_MODEL}
    )

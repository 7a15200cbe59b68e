"""Import and export models as MLlib stages: a classifier, a scaler and string indexers.

Each stage is a folder with one line of JSON in ``metadata`` and one Parquet row in ``data``.
Indexer vocabularies stay in DataFrames rather than being collected to the driver.
"""

import json
import time
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tocsin.concurrency import run_concurrently
from tocsin.model.classifier import Model, ModelError
from tocsin.model.storage import current_folder
from tocsin.model.vocabulary import CODED_COLUMNS, Vocabulary, code_column
from tocsin.schema import FEATURES, TARGET
from tocsin.sources.filesystem import Location, join_path
from tocsin.sources.store import VersionedFolder

# MLlib stage class names and fixed folder names. Indexer folders are named after their column.
_CLASSIFIER_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"
_SCALER_CLASS = "org.apache.spark.ml.feature.StandardScalerModel"
_INDEXER_CLASS = "org.apache.spark.ml.feature.StringIndexerModel"
CLASSIFIER_FOLDER = "classifier_model"
SCALER_FOLDER = "scaler_model"


def import_stages(spark: SparkSession, location: str) -> Model:
    """Import a model from the stage folders at ``location``, identifying each by its metadata."""
    location = current_folder(spark, location)
    folders = defaultdict(list)
    for name in Location(spark, location).names():
        if Location(spark, join_path(location, name, "metadata")).exists():
            folder = join_path(location, name)
            folders[_read_metadata(spark, folder)["class"]].append(folder)
    for kind in (_CLASSIFIER_CLASS, _SCALER_CLASS):
        if len(folders[kind]) != 1:
            raise ModelError(
                f"{location} must hold one {kind}, but has {len(folders[kind])}"
            )
    return import_mllib_model(
        spark,
        *folders[_CLASSIFIER_CLASS],
        *folders[_SCALER_CLASS],
        folders[_INDEXER_CLASS],
    )


def import_mllib_model(
    spark: SparkSession,
    classifier_path: str,
    scaler_path: str,
    indexer_paths: Sequence[str],
) -> Model:
    """Build a model that reproduces the predictions of saved MLlib stages, without retraining.

    The paths must point to a ``LogisticRegressionModel``, a ``StandardScalerModel`` over the 16
    features in slot order, and ``StringIndexerModel``s covering the categorical and target columns.
    Raises :class:`ModelError` if a stage is missing or the stages are incompatible.
    """
    label_dfs = _read_indexer_labels(spark, indexer_paths)
    classifier_row, scaler_row = run_concurrently(
        spark,
        [
            partial(_read_stage_data, spark, path)
            for path in (classifier_path, scaler_path)
        ],
    )
    std_devs = _to_numpy(scaler_row.std, VectorUDT())
    intercepts = _to_numpy(classifier_row.interceptVector, VectorUDT())
    coefficients = _to_numpy(classifier_row.coefficientMatrix, MatrixUDT())
    scaler_params = _read_params(spark, scaler_path)
    is_scale_only = scaler_params.get("withStd", True) and not scaler_params.get(
        "withMean", False
    )
    if len(intercepts) != len(coefficients):
        raise ModelError(
            "The classifier does not have one intercept for each row of coefficients"
        )
    if not is_scale_only or {coefficients.shape[1], len(std_devs)} != {len(FEATURES)}:
        raise ModelError(
            f"The stages must use the {len(FEATURES)} features, scaled but uncentred"
        )
    weights = np.column_stack([intercepts, coefficients])
    if not classifier_row.isMultinomial:
        # A binomial model stores only the margin of class 1 relative to class 0.
        weights = np.vstack([np.zeros_like(weights), weights])

    # Rare classes absent from the classifier's training data have an index but no weights.
    label_dfs[TARGET] = label_dfs[TARGET].filter(F.col("code") < len(weights))
    classes = [
        row.label for row in label_dfs[TARGET].orderBy("code").take(len(weights))
    ]
    if len(classes) < len(weights):
        raise ModelError(
            f"The classifier has {len(weights)} classes, but {len(classes)} are named"
        )
    return Model(
        vocabulary=Vocabulary.of(reduce(DataFrame.union, label_dfs.values())),
        std_devs=std_devs.tolist(),
        classes=classes,
        intercepts=weights[:, 0].tolist(),
        coefficients=weights[:, 1:].tolist(),
    )


def export_stages(model: Model, location: str) -> str:
    """Export a model as ten MLlib stage folders, replacing any previous export.

    The stages are published atomically as a new version of ``location``. Returns its folder.
    """
    spark = model.vocabulary.entries.sparkSession
    entries_df = model.vocabulary.entries
    n_classes = len(model.classes)
    n_features = len(FEATURES)
    classifier_row = Row(
        numClasses=n_classes,
        numFeatures=n_features,
        interceptVector=DenseVector(model.intercepts),
        coefficientMatrix=DenseMatrix(
            n_classes, n_features, np.ravel(model.coefficients), True
        ),
        isMultinomial=True,
    )
    int_casts = {
        name: F.col(name).cast("int") for name in ("numClasses", "numFeatures")
    }
    # The format requires means, but the scaler ignores them when withMean is false.
    scaler_row = Row(
        std=DenseVector(model.std_devs), mean=DenseVector(np.zeros(n_features))
    )
    stages = {
        CLASSIFIER_FOLDER: (
            _CLASSIFIER_CLASS,
            {"featuresCol": "scaled_features", "labelCol": "label"},
            spark.createDataFrame([classifier_row]).withColumns(int_casts),
        ),
        SCALER_FOLDER: (
            _SCALER_CLASS,
            {
                "inputCol": "features",
                "outputCol": "scaled_features",
                "withMean": False,
                "withStd": True,
            },
            spark.createDataFrame([scaler_row]),
        ),
    }
    labels_expr = (
        "array(sort_array(collect_list(struct(code, label))).label) AS labelsArray"
    )
    for name in CODED_COLUMNS:
        labels_df = entries_df.filter(F.col("feature") == name).selectExpr(labels_expr)
        indexer_params = {"inputCol": name, "outputCol": code_column(name)}
        stages[code_column(name)] = _INDEXER_CLASS, indexer_params, labels_df
    with VersionedFolder(spark, location).new_version() as folder:
        run_concurrently(
            spark,
            [partial(_write, folder, name, *stage) for name, stage in stages.items()],
        )
    return folder


def _write(
    folder: str, name: str, kind: str, parameters: dict, data: DataFrame
) -> None:
    metadata = {
        "class": kind,
        "timestamp": int(1000 * time.time()),
        "sparkVersion": data.sparkSession.version,
        "uid": name,
        "paramMap": parameters,
        "defaultParamMap": {},
    }
    data.coalesce(1).write.parquet(join_path(folder, name, "data"))
    metadata_file = Location(
        data.sparkSession, join_path(folder, name, "metadata", "part-00000")
    )
    metadata_file.create(json.dumps(metadata) + "\n")


def _read_indexer_labels(
    spark: SparkSession, indexer_paths: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the vocabulary entries for each encoded column from the saved indexers."""
    label_dfs = {}
    for folder in indexer_paths:
        parameters = _read_params(spark, folder)
        data = spark.read.schema("labelsArray array<array<string>>").parquet(
            *_files(spark, folder, "data")
        )
        for i, name in enumerate(
            parameters.get("inputCols") or [parameters.get("inputCol")]
        ):
            if name in label_dfs:
                raise ModelError(f"Several indexers code {name}")
            exploded_df = data.select(
                F.posexplode(F.get("labelsArray", i)).alias("code", "label")
            )
            label_dfs[name] = exploded_df.select(
                F.lit(name).alias("feature"), "label", F.col("code").cast("long")
            )
    if missing := [name for name in CODED_COLUMNS if name not in label_dfs]:
        raise ModelError(f"None of the indexers codes {', '.join(missing)}")
    return {name: label_dfs[name] for name in CODED_COLUMNS}


def _files(spark: SparkSession, folder: str, subdir: str) -> list[str]:
    """List the non-hidden files in a stage's ``metadata`` or ``data`` folder."""
    names = [
        name
        for name in Location(spark, join_path(folder, subdir)).names()
        if name[0] not in "._"
    ]
    if not names:
        raise ModelError(
            f"The stage at {folder} is incomplete: its {subdir} is missing"
        )
    return [join_path(folder, subdir, name) for name in names]


def _read_metadata(spark: SparkSession, folder: str) -> dict:
    return json.loads(Location(spark, _files(spark, folder, "metadata")[0]).read_text())


def _read_params(spark: SparkSession, folder: str) -> dict:
    metadata = _read_metadata(spark, folder)
    return metadata.get("defaultParamMap", {}) | metadata["paramMap"]


def _read_stage_data(spark: SparkSession, folder: str) -> Row:
    return spark.read.parquet(*_files(spark, folder, "data")).first()


def _to_numpy(value: object, kind: VectorUDT | MatrixUDT) -> np.ndarray:
    """Convert a dense or sparse vector or matrix to NumPy, whether stored as a UDT or a struct."""
    return (kind.deserialize(value) if isinstance(value, Row) else value).toArray()

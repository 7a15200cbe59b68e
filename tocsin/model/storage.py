"""Save and load models.

A model is stored as three plain Parquet tables: ``model_labels`` (the eight vocabularies),
``model_scales`` and ``model_weights``. They are published atomically as one version, so a reader
never sees a mix of two models, and an interrupted save leaves the previous model in use.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain, starmap

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tocsin.concurrency import run_concurrently
from tocsin.model.classifier import Model, ModelError
from tocsin.model.family import ModelFamily
from tocsin.model.features import Scaler
from tocsin.model.vocabulary import CODED_COLUMNS, MODEL_NO, Vocabulary
from tocsin.schema import FEATURES, TABLES, TARGET
from tocsin.sources.filesystem import Location
from tocsin.sources.records import local_table
from tocsin.sources.store import VersionedFolder
from tocsin.sources.tables import table_location

LABELS = "model_labels"
SCALES = "model_scales"
WEIGHTS = "model_weights"


def save_model(
    model: Model,
    location: str,
    *,
    notes: Mapping[str, DataFrame] | None = None,
    load_id: str = "",
) -> None:
    """Save ``model`` as the current version at ``location``, with any extra tables in ``notes``."""
    tables = _tables(model.vocabulary, {0: model})
    save_tables({**tables, **(notes or {})}, location, load_id)


def load_model(spark: SparkSession, location: str) -> Model:
    """Load the current model from a versioned location or a plain folder with the three tables.

    Raises :class:`ModelError` identifying the component that is missing or inconsistent, if any.
    """
    labels_df, scales_df, weights_df = _read(spark, location, family=False)
    actions = [
        df.collect
        for df in (labels_df.filter(F.col("feature") == TARGET), scales_df, weights_df)
    ]
    return _assemble_model(
        *run_concurrently(spark, [partial(Vocabulary.of, labels_df), *actions]),
        location,
    )


def fingerprint(model: Model) -> str:
    """Return a short hash of a model's vocabulary and weights, independent of storage location."""
    hash_expr = "xxhash64(feature, label, bigint(code))::decimal(20, 0)"
    (labels_hash,) = model.vocabulary.entries.selectExpr(f"sum({hash_expr})").first()
    return hashlib.sha256(
        repr((labels_hash, model.unscaled_weights())).encode()
    ).hexdigest()[:16]


def save_vocabulary(vocabulary: Vocabulary, location: str) -> None:
    """Save a standalone vocabulary, including its counts if present."""
    save_tables({LABELS: vocabulary.entries}, location)


def load_vocabulary(spark: SparkSession, location: str) -> Vocabulary:
    """Load a vocabulary saved by :func:`save_vocabulary` or as part of a full model."""
    return Vocabulary.of(
        read_model_table(spark, current_folder(spark, location), LABELS, TABLES[LABELS])
    )


def save_scaler(spark: SparkSession, scaler: Scaler, location: str) -> None:
    """Save a standalone scaler."""
    rows = zip(range(len(FEATURES)), FEATURES, scaler.means, scaler.std_devs)
    scales_df = local_table(
        spark, rows, "slot int, feature string, mean double, std_dev double"
    )
    save_tables({SCALES: scales_df.coalesce(1)}, location)


def load_scaler(spark: SparkSession, location: str) -> Scaler:
    """Load a scaler saved by :func:`save_scaler`, or from a full model (which stores no means)."""
    rows = read_model_table(spark, current_folder(spark, location), SCALES).collect()
    scales = {row.feature: row.asDict() for row in rows}
    if missing := [name for name in FEATURES if name not in scales]:
        raise ModelError(f"The scaler at {location} lacks {', '.join(missing)}")
    return Scaler(
        *zip(
            *((scales[name].get("mean"), scales[name]["std_dev"]) for name in FEATURES)
        )
    )


def save_family(
    spark: SparkSession,
    batches: Iterable[tuple[Vocabulary, Mapping[int, Model]]],
    location: str,
    notes: Mapping[str, DataFrame],
) -> None:
    """Save multiple models to the same three tables, keyed by ``model_no``.

    Models are passed in batches with their vocabularies, so only one batch needs to be in memory.
    """
    with VersionedFolder(spark, location).new_version() as folder:
        for tables in chain([notes], starmap(_tables, batches)):
            _append_tables(tables, folder)


def load_family(spark: SparkSession, location: str) -> ModelFamily:
    """Load a model family saved by :func:`save_family`."""
    return ModelFamily.of_tables(*_read(spark, location, family=True))


def save_tables(
    tables: Mapping[str, DataFrame], location: str, load_id: str = ""
) -> None:
    """Atomically publish ``tables`` as a new version of ``location``."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, location).new_version(load_id=load_id) as folder:
        _append_tables(tables, folder)


def _append_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    writes = [
        partial(df.write.parquet, table_location(folder, name), mode="append")
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, writes)


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest version's folder, or ``location`` itself if it is unversioned."""
    return (VersionedFolder(spark, location).live_paths() or [location])[-1]


def read_model_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table of a saved model."""
    location = table_location(folder, name)
    if not Location(spark, location).exists():
        raise ModelError(f"The model at {folder} is incomplete: {name} is missing")
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        location
    )


def _table_schema(name: str, *, family: bool) -> StructType:
    return StructType(
        [StructField(MODEL_NO, IntegerType())] * family + TABLES[name].fields
    )


def _tables(
    vocabulary: Vocabulary, models: Mapping[int, Model]
) -> dict[str, DataFrame]:
    spark = vocabulary.entries.sparkSession
    scale_rows, weight_rows = [], []
    for model_no, model in models.items():
        scale_rows += [
            (model_no, slot, FEATURES[slot], sd)
            for slot, sd in enumerate(model.std_devs)
        ]
        terms = zip(model.intercepts, model.coefficients)
        weight_rows += [
            (model_no, i, intercept, coefs)
            for i, (intercept, coefs) in enumerate(terms)
        ]
    tables = {
        LABELS: vocabulary.entries,
        SCALES: local_table(
            spark, scale_rows, _table_schema(SCALES, family=True)
        ).coalesce(1),
        WEIGHTS: local_table(
            spark, weight_rows, _table_schema(WEIGHTS, family=True)
        ).coalesce(1),
    }
    family = bool(vocabulary.scope)
    return {
        name: df.to(_table_schema(name, family=family)) for name, df in tables.items()
    }


def _read(spark: SparkSession, location: str, *, family: bool) -> list[DataFrame]:
    folder = current_folder(spark, location)
    names = LABELS, SCALES, WEIGHTS
    return [
        read_model_table(spark, folder, name, _table_schema(name, family=family))
        for name in names
    ]


def _assemble_model(
    vocabulary: Vocabulary,
    class_rows: Sequence[Row],
    scale_rows: Sequence[Row],
    weight_rows: Sequence[Row],
    location: str,
) -> Model:
    def require(condition: bool, message: str) -> None:
        if not condition:
            raise ModelError(f"The model at {location} is incomplete: {message}")

    for name in CODED_COLUMNS:
        require(vocabulary.size(name) > 0, f"{LABELS} has no vocabulary for {name}")
    scales_by_feature = {row.feature: row for row in scale_rows}
    require(
        sorted(
            scales_by_feature[name].slot
            for name in FEATURES
            if name in scales_by_feature
        )
        == list(range(len(FEATURES))),
        f"{SCALES} does not give each of the {len(FEATURES)} features a slot",
    )
    weight_rows = sorted(weight_rows, key=lambda row: row.class_index)
    require(
        [row.class_index for row in weight_rows] == list(range(len(class_rows)))
        and all(len(row.coefficients) == len(FEATURES) for row in weight_rows),
        f"{WEIGHTS} does not hold {len(FEATURES)} coefficients for each of {len(class_rows)} classes",
    )
    slots = [scales_by_feature[name].slot for name in FEATURES]
    return Model(
        vocabulary=vocabulary,
        std_devs=[scales_by_feature[name].std_dev for name in FEATURES],
        classes=[row.label for row in sorted(class_rows, key=lambda row: row.code)],
        intercepts=[row.intercept for row in weight_rows],
        coefficients=[
            [row.coefficients[slot] for slot in slots] for row in weight_rows
        ],
    )

"""Tests for vocabularies, scaling, scoring and model persistence, checked against MLlib and NumPy."""

import shutil

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)

from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.samples import (
    make_df,
    make_incident,
    model_tables,
    write_data_folder,
    write_parquet,
)
from tocsin.jobs.training import import_model
from tocsin.model import features, storage
from tocsin.model.classifier import ModelError, score
from tocsin.model.mllib_stages import export_stages, import_mllib_model, import_stages
from tocsin.model.storage import load_model, save_model
from tocsin.model.vocabulary import (
    encode_categories,
    encode_with_unseen,
    fit_vocabulary,
)
from tocsin.operators.cleaning import clean_incidents
from tocsin.plans import scoring, scoring_sql
from tocsin.plans.preparation import drop_unlabeled
from tocsin.schema import CATEGORIES, DATE_FIELDS, MEASURES, TABLES, TARGET
from tocsin.sources.tables import read_table


def make_city_incidents_df(session, *cities):
    return make_df(
        session, [make_incident(i, city=city) for i, city in enumerate(cities)]
    )


def test_encoding_orders_by_frequency_with_unseen_values_last(any_session):
    vocabulary = fit_vocabulary(
        make_city_incidents_df(any_session, "b", "a", "c", "c", None, "Unknown"),
        ["city"],
    )
    encoded_df = encode_with_unseen(
        make_city_incidents_df(any_session, "a", "b", "c", "z", None),
        vocabulary,
        ["city"],
    )
    expected = [(None, 0), ("a", 2), ("b", 3), ("c", 1), ("z", 4)]
    assert sorted_rows(encoded_df.select("city", "city_index")) == expected


def test_strict_encoding_raises_on_unseen_value(spark):
    vocabulary = fit_vocabulary(make_city_incidents_df(spark, "a"))
    with pytest.raises(Exception, match="Unseen city: z"):
        encode_categories(make_city_incidents_df(spark, "z"), vocabulary).collect()


def test_encoding_and_scaling_match_mllib(spark, small_data):
    df = drop_unlabeled(spark, small_data)
    vocabulary = fit_vocabulary(df)
    indexer = StringIndexer(
        inputCols=list(CATEGORIES), outputCols=[f"{c}_" for c in CATEGORIES]
    )
    entries = sorted_rows(vocabulary.entries.select("feature", "code", "label"))
    for name, labels in zip(CATEGORIES, indexer.fit(df.fillna("Unknown")).labelsArray):
        assert [label for feature, _, label in entries if feature == name] == list(
            labels
        )

    assembled_df = features.assemble_features(df, vocabulary)
    vectors_df = assembled_df.withColumn("raw", features.feature_vector())
    mllib_scaler = StandardScaler(inputCol="raw", outputCol="scaled").fit(vectors_df)
    scaler = features.fit_scaler(df, vocabulary)
    assert scaler.means == pytest.approx(mllib_scaler.mean.toArray())
    scaled_df = features.scale_features(
        mllib_scaler.transform(vectors_df), scaler.std_devs
    )
    for expected, *actual in scaled_df.select("scaled", *features.SLOTS).collect():
        np.testing.assert_allclose(actual, expected.toArray())


@pytest.mark.parametrize(
    "killed, scaled", [(["1", "2", "3"], [1, 2, 3]), (["0.1"] * 3, [0] * 3)]
)
def test_scaling_skips_centring_and_zeroes_constant_features(spark, killed, scaled):
    df = make_df(
        spark, [make_incident(i, nkill=value) for i, value in enumerate(killed)]
    )
    vocabulary = fit_vocabulary(df)
    std_devs = features.fit_scaler(df, vocabulary).std_devs
    scaled_df = features.scale_features(
        features.assemble_features(df, vocabulary), std_devs
    )
    assert sorted_rows(scaled_df.select("feature_nkill", "feature_iyear")) == [
        (x, 0) for x in scaled
    ]


def test_fit_scaler_does_not_overflow_on_extreme_values(spark):
    df = make_df(
        spark,
        [make_incident(1, nkill=value) for value in ("1" + "0" * 200, "0", "0", "7")],
    )
    scaler = features.fit_scaler(df, fit_vocabulary(df))
    assert (scaler.means[3], scaler.std_devs[3]) == pytest.approx((2.5e199, 5e199))


def test_probabilities_are_finite_for_extreme_values(spark, small_data):
    df = make_df(
        spark,
        [make_incident(n, **dict.fromkeys(MEASURES, "9" * n)) for n in (100, 308)],
    )
    predictions_df = score(df, load_model(spark, small_data)).select(
        "prediction", "probabilities"
    )
    large, largest = predictions_df.collect()
    assert large == largest and sum(largest.probabilities) == 1


@pytest.mark.parametrize(
    "name", ["class_probabilities", "feature_ablation", "explain_predictions"]
)
def test_scoring_without_loop_unrolling_matches_sql(spark, odd_data, monkeypatch, name):
    monkeypatch.setattr("tocsin.functions.loops.WRITTEN_OUT", 1)
    expected = run_sql(odd_data, getattr(scoring_sql, name.upper()))
    assert_same_rows(getattr(scoring, name)(spark, odd_data), expected)


def test_vocabulary_and_scaler_round_trip_independently(spark, odd_data, tmp_path):
    df = drop_unlabeled(spark, odd_data)
    vocabulary = fit_vocabulary(df)
    scaler = features.fit_scaler(df, vocabulary)
    storage.save_vocabulary(vocabulary, str(tmp_path / "codes"))
    storage.save_scaler(spark, scaler, str(tmp_path / "scales"))
    loaded = storage.load_vocabulary(spark, str(tmp_path / "codes"))
    assert_same_rows(encode_categories(df, loaded), encode_categories(df, vocabulary))
    assert storage.load_scaler(spark, str(tmp_path / "scales")) == scaler


def test_score_applies_softmax_and_breaks_ties_by_lowest_class_index(spark, odd_data):
    model = load_model(spark, odd_data)
    scored_pdf = score(read_table(spark, odd_data, "incidents"), model).toPandas()
    scale_factors = [1 / std_dev if std_dev else 0 for std_dev in model.std_devs]
    inputs = scored_pdf[list(features.SLOTS)].to_numpy() * scale_factors
    margins = (inputs[:, None, :] * model.coefficients).sum(axis=2) + model.intercepts
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    probabilities = exp_margins / exp_margins.sum(axis=1, keepdims=True)
    assert margins.max() > 1000
    np.testing.assert_allclose(
        np.stack(scored_pdf.probabilities), probabilities, atol=1e-9
    )
    np.testing.assert_allclose(scored_pdf.confidence, probabilities.max(axis=1))
    assert scored_pdf.prediction.tolist() == margins.argmax(axis=1).tolist()
    assert set(scored_pdf.prediction) == {0, 1, 2}


def test_save_model_overwrites_previous_model_and_preserves_scores(
    spark, odd_data, small_data, tmp_path
):
    def score_incidents(model):
        incidents_df = read_table(spark, odd_data, "incidents")
        return score(incidents_df, model).drop("margins", "probabilities")

    model = load_model(spark, odd_data)
    save_model(load_model(spark, small_data), str(tmp_path))
    save_model(model, str(tmp_path))
    assert_same_rows(
        score_incidents(load_model(spark, str(tmp_path))), score_incidents(model)
    )


def test_failed_save_preserves_previous_model(spark, odd_data, small_data, tmp_path):
    model = load_model(spark, odd_data)
    save_model(model, str(tmp_path))
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS note")
    with pytest.raises(Exception, match="lost"):
        save_model(
            load_model(spark, small_data), str(tmp_path), notes={"note": failing_df}
        )
    assert load_model(spark, str(tmp_path)).coefficients == model.coefficients


def test_load_model_aligns_coefficients_by_saved_feature_index(
    spark, odd_data, tmp_path
):
    tables = model_tables()
    for scale in tables["model_scales"]:
        scale["slot"] = 15 - scale["slot"]
    for weights in tables["model_weights"]:
        weights["coefficients"] = weights["coefficients"][::-1]
    reversed_model = load_model(spark, write_data_folder(tmp_path, tables))
    assert (
        reversed_model.unscaled_coefficients()
        == load_model(spark, odd_data).unscaled_coefficients()
    )


@pytest.mark.parametrize("missing", ["model_labels", "model_scales", "model_weights"])
def test_load_model_raises_on_missing_table(spark, tmp_path, missing):
    for name, rows in model_tables().items():
        if name != missing:
            write_parquet(tmp_path / f"{name}.parquet", rows, TABLES[name])
    with pytest.raises(ModelError, match=f"{missing} is missing"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name, lost, message",
    [
        ("model_labels", ("feature", "city"), "no vocabulary for city"),
        ("model_scales", ("feature", "city"), "each of the 16 features"),
        ("model_weights", ("class_index", 1), "each of 4 classes"),
    ],
)
def test_load_model_raises_on_missing_rows(spark, tmp_path, name, lost, message):
    tables = model_tables()
    tables[name] = [row for row in tables[name] if lost not in row.items()]
    with pytest.raises(ModelError, match=message):
        load_model(spark, write_data_folder(tmp_path, tables))


@pytest.mark.parametrize("types", ["true", f"{TARGET} IN ('raid', 'blast')"])
def test_imported_model_matches_mllib_probabilities(spark, odd_data, tmp_path, types):
    raw_df = drop_unlabeled(spark, odd_data).where(types)
    clean_df = clean_incidents(raw_df).fillna(0)
    index_cols = [f"{name}_code" for name in CATEGORIES]
    stages = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=index_cols),
        StringIndexer(inputCol=TARGET, outputCol="label"),
        VectorAssembler(
            inputCols=[*DATE_FIELDS, *MEASURES, *index_cols], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=5),
    ]
    pipeline_model = Pipeline(stages=stages).fit(clean_df)
    stage_paths = [str(tmp_path / stage.uid) for stage in pipeline_model.stages]
    for stage, path in zip(pipeline_model.stages, stage_paths):
        stage.save(path)

    *indexer_paths, _, scaler_path, classifier_path = stage_paths
    scored_df = score(
        raw_df, import_mllib_model(spark, classifier_path, scaler_path, indexer_paths)
    )
    expected = dict(
        pipeline_model.transform(clean_df)
        .select("incident_id", "probability")
        .collect()
    )
    for incident_id, probabilities in scored_df.select(
        "incident_id", "probabilities"
    ).collect():
        np.testing.assert_allclose(probabilities, expected[incident_id], atol=1e-9)
    with pytest.raises(ModelError, match=TARGET):
        import_mllib_model(spark, classifier_path, scaler_path, indexer_paths[:1])


def test_exported_stages_load_in_mllib_and_import_only_if_complete(
    spark, odd_data, tmp_path
):
    model = load_model(spark, odd_data)
    raw_df = drop_unlabeled(spark, odd_data)
    export_dir = export_stages(model, str(tmp_path / "stages"))
    index_cols = [f"{name}_index" for name in CATEGORIES]
    stages = [
        *(
            StringIndexerModel.load(f"{export_dir}/{name}").setHandleInvalid("keep")
            for name in index_cols
        ),
        VectorAssembler(
            inputCols=[*DATE_FIELDS, *MEASURES, *index_cols], outputCol="features"
        ),
        StandardScalerModel.load(f"{export_dir}/scaler_model"),
        LogisticRegressionModel.load(f"{export_dir}/classifier_model"),
    ]
    mllib_scored_df = PipelineModel(stages).transform(clean_incidents(raw_df).fillna(0))
    expected = dict(mllib_scored_df.select("incident_id", "probability").collect())
    for incident_id, actual in (
        score(raw_df, model).select("incident_id", "probabilities").collect()
    ):
        np.testing.assert_allclose(actual, expected[incident_id], atol=1e-9)
    imported = import_stages(spark, str(tmp_path / "stages"))
    assert storage.fingerprint(imported) == storage.fingerprint(model)

    for missing, message in (
        ("city_index", "codes city"),
        ("scaler_model", "StandardScalerModel"),
    ):
        shutil.copytree(
            export_dir, tmp_path / missing, ignore=shutil.ignore_patterns(missing)
        )
        with pytest.raises(ModelError, match=message):
            import_model(spark, str(tmp_path / missing), str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()

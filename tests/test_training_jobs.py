"""Tests for the held-out accuracy and saved artifacts of the training jobs."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.samples import make_df, make_incident
from tocsin.jobs import selection
from tocsin.jobs import training as jobs
from tocsin.jobs.scoring import predict
from tocsin.model.classifier import score
from tocsin.model.storage import current_folder, load_model, read_model_table
from tocsin.model.training import TrainingOptions, fit_classifier
from tocsin.operators.splitting import train_test_split
from tocsin.plans import features_sql, scoring_sql, training
from tocsin.plans.preparation import drop_unlabeled
from tocsin.schema import FEATURES
from tocsin.sources.csv_files import write_csv
from tocsin.sources.tables import read_table


def accuracy(pdf, prediction_col="predicted_label"):
    return (pdf[prediction_col] == pdf.actual_label).mean()


def gain_over_majority(pdf, prediction_col="predicted_label"):
    return (
        accuracy(pdf, prediction_col)
        - pdf.actual_label.value_counts(normalize=True).max()
    )


def held_out(pdf):
    return pdf[pdf.split == "test"]


def select_predicted_labels(predictions):
    return predictions.select("incident_id", "predicted_label")


@pytest.fixture(scope="module")
def labelled(spark, medium_data):
    return drop_unlabeled(spark, medium_data).toPandas()


def assert_predicted_labels_in_training_split(pdf, labelled):
    assert sorted(zip(pdf.incident_id, pdf.actual_label)) == sorted(
        zip(labelled.incident_id, labelled.attacktype1_txt)
    )
    assert set(pdf.predicted_label) <= set(pdf[pdf.split == "train"].actual_label)


def test_classifier_beats_majority_baseline_on_test_split(spark, medium_data, labelled):
    pdf = training.train_and_evaluate(spark, medium_data).toPandas()
    assert_predicted_labels_in_training_split(pdf, labelled)
    assert set(pdf.test_accuracy) == {accuracy(held_out(pdf))}
    assert gain_over_majority(held_out(pdf)) >= 0.2


def test_reloaded_model_scores_new_dataset(spark, medium_data):
    pdf = training.train_save_and_score(spark, medium_data).toPandas()
    assert len(pdf) == read_table(spark, medium_data, "incidents").count()
    assert pdf.confidence.between(0, 1, inclusive="right").all()
    assert gain_over_majority(pdf.dropna()) >= 0.1


def test_fitted_weights_minimize_loss(spark, medium_data):
    weights = training.fit_classifier(spark, medium_data).toPandas()
    weight_matrix = weights.pivot(index="class_index", columns="term", values="weight")
    scaled_pdf = run_sql(medium_data, features_sql.SCALE_FEATURES).to_pandas()
    features = scaled_pdf.iloc[:, 2:].to_numpy()
    margins = (
        features @ weight_matrix[list(FEATURES)].to_numpy().T
        + weight_matrix.intercept.to_numpy()
    )
    residuals = np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))
    residuals -= np.eye(len(weight_matrix))[scaled_pdf.label]
    assert np.abs(residuals.mean(axis=0)).max() < 1e-4
    assert (
        np.abs(residuals.T @ (features - features.mean(axis=0)) / len(features)).max()
        < 1e-4
    )


def test_class_weighted_model_predicts_minority_classes(spark, medium_data, labelled):
    pdf = training.train_class_weighted(spark, medium_data).toPandas()
    assert_predicted_labels_in_training_split(pdf, labelled)
    recalls = [accuracy(group) for _, group in held_out(pdf).groupby("actual_label")]
    majority_label = pdf.actual_label.mode()[0]
    assert np.mean(recalls) >= 0.2
    assert (pdf.predicted_label == majority_label).sum() <= (
        pdf.actual_label == majority_label
    ).sum()


def test_unordered_categories_reach_high_accuracy(spark, medium_data, labelled):
    pdf = training.train_unordered_categories(spark, medium_data).toPandas()
    assert_predicted_labels_in_training_split(pdf, labelled)
    assert accuracy(held_out(pdf)) >= 0.75


def test_only_large_regions_get_their_own_model(spark, medium_data, labelled):
    pdf = training.train_per_region(spark, medium_data).toPandas()
    assert_predicted_labels_in_training_split(pdf, labelled)
    assert set(pdf.own_model) == {True, False}
    for _, region_pdf in pdf.groupby("region_txt"):
        assert set(region_pdf.own_model) == {(region_pdf.split == "train").sum() >= 500}
    assert gain_over_majority(held_out(pdf)) >= 0.15


def test_cross_validation_selects_most_accurate_penalty(spark, medium_data, labelled):
    scores = training.cross_validate_penalty(spark, medium_data).toPandas()
    totals = scores.groupby("penalty")[["n_test", "n_correct"]].sum()
    n_correct, best_penalty = max(zip(totals.n_correct, totals.index))
    assert (len(scores), list(totals.index)) == (9, [0, 0.001, 0.01])
    assert set(totals.n_test) == set(scores.n_labelled) == {len(labelled)}
    assert list(scores.chosen) == list(scores.penalty == best_penalty)
    assert list(scores.accuracy) == list(scores.n_correct / scores.n_test)
    assert n_correct - labelled.attacktype1_txt.value_counts().max() >= 0.2 * len(
        labelled
    )


def test_backtest_covers_latest_five_years(spark, medium_data, labelled):
    pdf = training.backtest_by_year(spark, medium_data).toPandas()
    years = sorted(labelled.iyear.dropna().unique())[-5:]
    assert sorted(pdf.incident_id) == sorted(
        labelled.incident_id[labelled.iyear.isin(years)]
    )
    assert set(zip(pdf.iyear, pdf.n_train)) == {
        (y, (labelled.iyear < y).sum()) for y in years
    }
    assert gain_over_majority(pdf) >= 0.1


def test_backtest_does_not_leak_test_year_into_training(spark):
    years = [None, 2000, 2000, 2001, 2003]
    df = make_df(
        spark,
        [
            make_incident(n, iyear=y, attacktype1_txt=str(y))
            for n, y in enumerate(years)
        ],
    )
    result_df = selection.backtest_by_year(spark, df).select(
        "iyear", "n_train", "predicted_label"
    )
    assert sorted(result_df.collect()) == [(2001, 2, "2000"), (2003, 3, "2001")]
    assert selection.backtest_by_year(spark, df.where("iyear = 2000")).isEmpty()


def test_promotion_compares_both_models_on_test_split(spark, medium_data):
    pdf = training.retrain_and_promote(spark, medium_data).toPandas()
    saved_predictions = (
        run_sql(medium_data, scoring_sql.BATCH_PREDICT).to_pandas().dropna()
    )
    assert sorted(zip(pdf.incident_id, pdf.saved_label)) == sorted(
        set(zip(saved_predictions.incident_id, saved_predictions.predicted_label))
    )
    test_pdf = held_out(pdf)
    assert set(pdf.promoted) == {
        accuracy(test_pdf, "candidate_label") > accuracy(test_pdf, "saved_label")
    }
    assert gain_over_majority(test_pdf, "candidate_label") >= 0.1


def test_candidate_is_promoted_only_if_strictly_better(spark, odd_data, tmp_path):
    df = make_df(
        spark, [make_incident(n, attacktype1_txt="novel") for n in range(40)] * 2
    )
    output_dir = str(tmp_path)
    for model_dir, expected in (
        (odd_data, (0.0, 1.0, True)),
        (output_dir, (1.0, 1.0, False)),
    ):
        selection.retrain_and_promote(spark, df, model_dir, output_dir)
        record = read_model_table(
            spark, current_folder(spark, output_dir), "promotion"
        ).first()
        assert (
            record.saved_accuracy,
            record.candidate_accuracy,
            record.promoted,
        ) == expected
        assert load_model(spark, output_dir).classes == ["novel"]


def test_training_from_csv_saves_evaluated_model(spark, odd_data, tmp_path):
    df = drop_unlabeled(spark, odd_data).replace("", "blank")
    csv_dir = str(tmp_path / "files")
    model_dir = str(tmp_path / "model")
    write_csv(df, csv_dir)
    run = jobs.train(spark, csv_dir, model_dir, input_format="csv-multiline")
    assert_same_rows(
        select_predicted_labels(score(df, load_model(spark, model_dir))),
        select_predicted_labels(run.predictions),
    )
    assert run.summary() == f"Held-out accuracy: {run.test_accuracy:.4f}"


def test_reloaded_tree_gives_same_predictions(spark, odd_data, tmp_path):
    df = drop_unlabeled(spark, odd_data)
    run = jobs.train_tree(spark, df, str(tmp_path))
    rescored_df = predict(df, str(tmp_path))
    assert_same_rows(
        select_predicted_labels(rescored_df), select_predicted_labels(run.predictions)
    )


def test_tree_learns_from_categories_of_any_frequency_rank(spark, tmp_path):
    cities = [city for city in range(200) for _ in range(60 if city < 63 else 45)]
    labels = ["usual" if city < 63 else "abc"[city % 3] for city in range(200)]
    rows = [
        make_incident(n, city=str(city), attacktype1_txt=labels[city])
        for n, city in enumerate(cities)
    ]
    assert (
        jobs.train_tree(spark, make_df(spark, rows), str(tmp_path)).test_accuracy
        >= 0.97
    )


def test_regional_models_are_fitted_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "_MODELS_AT_ONCE", 2)
    rows = [
        make_incident(n, region_txt=str(n % 4), attacktype1_txt="abba"[n % 4])
        for n in range(80)
    ]
    run = jobs.train_per_region(spark, make_df(spark, rows), str(tmp_path), min_rows=5)
    assert (
        run.predictions.where("own_model AND predicted_label = attacktype1_txt").count()
        == 80
    )


def test_encoding_and_scaling_can_be_fitted_on_all_rows(spark, small_data):
    pdf = (
        training.train_and_export_stages(spark, small_data)
        .toPandas()
        .sort_values("incident_id")
    )
    expected_pdf = (
        run_sql(small_data, features_sql.SCALE_FEATURES)
        .to_pandas()
        .sort_values("incident_id")
    )
    assert list(pdf.label) == list(expected_pdf.label)
    np.testing.assert_allclose(np.stack(pdf.scaled_features), expected_pdf.iloc[:, 2:])
    test_pdf = held_out(pdf).rename(columns={"label": "actual_label"})
    assert set(pdf.test_accuracy) == {accuracy(test_pdf, "prediction")}
    assert gain_over_majority(test_pdf, "prediction") > 0


def test_regional_model_matches_standalone_fit(spark, medium_data, tmp_path):
    df = drop_unlabeled(spark, medium_data)
    run = jobs.train_per_region(spark, df, str(tmp_path), min_rows=1000)
    rescored_df = predict(df, str(tmp_path))
    assert_same_rows(
        select_predicted_labels(rescored_df), select_predicted_labels(run.predictions)
    )

    (largest_region,) = df.selectExpr("mode(region_txt)").first()
    region_df = df.where(df.region_txt == largest_region)
    expected_df = score(region_df, fit_classifier(train_test_split(region_df)[0]))
    assert_same_rows(
        select_predicted_labels(
            rescored_df.where(rescored_df.region_txt == largest_region)
        ),
        select_predicted_labels(expected_df),
    )


def test_cross_validation_saves_refit_with_larger_penalty_on_tie(spark, tmp_path):
    pairs = [(n, n % 2) for n in range(60)]
    df = make_df(
        spark,
        [make_incident(n, nkill=str(k), attacktype1_txt="ab"[k]) for n, k in pairs],
    )
    scores = selection.cross_validate_penalty(
        spark, df, str(tmp_path), penalties=[0.1, 0.05]
    )
    assert set(scores.select("penalty", "accuracy", "chosen").collect()) == {
        (0.1, 1.0, True),
        (0.05, 1.0, False),
    }
    expected_model = fit_classifier(df, TrainingOptions(penalty=0.1))
    saved_model = load_model(spark, str(tmp_path))
    np.testing.assert_allclose(
        saved_model.coefficients, expected_model.coefficients, atol=1e-2
    )

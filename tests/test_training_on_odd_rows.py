"""Every training query learns a synthetic rule despite nulls, malformed values and duplicates."""

from functools import partial

import pytest

from tests.samples import learnable_tables, write_data_folder
from tocsin.concurrency import run_concurrently
from tocsin.plans import training

PREDICTING = [
    training.train_and_evaluate,
    training.train_save_and_score,
    training.train_class_weighted,
    training.train_unordered_categories,
    training.train_per_region,
    training.backtest_by_year,
    training.retrain_and_promote,
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("learnable"), learnable_tables()
    )
    queries = [*PREDICTING, training.fit_classifier, training.cross_validate_penalty]

    def run(query):
        return query(spark, data_dir).toPandas()

    return dict(
        zip(
            queries, run_concurrently(spark, [partial(run, query) for query in queries])
        )
    )


@pytest.mark.parametrize("query", PREDICTING)
def test_model_generalizes_and_predicts_duplicates_consistently(results, query):
    pdf = results[query].rename(columns={"candidate_label": "predicted_label"}).dropna()
    test_pdf = pdf[pdf.split == "test"] if "split" in pdf else pdf
    if "n_train" in pdf:
        test_pdf = pdf[pdf.n_train >= 100]
    assert (test_pdf.predicted_label == test_pdf.actual_label).mean() >= 0.9
    assert pdf.groupby(pdf.incident_id.abs()).predicted_label.nunique().max() == 1


def test_weapon_type_has_largest_coefficient(results):
    coefficients = results[training.fit_classifier].query("term != 'intercept'")
    assert list(coefficients.label.unique()) == ["raid", "blast", ""]
    assert coefficients.term[coefficients.weight.abs().idxmax()] == "weaptype1_txt"


def test_selected_penalty_has_high_accuracy_on_every_fold(results):
    assert (
        results[training.cross_validate_penalty].query("chosen").accuracy.min() >= 0.9
    )

"""Tests for the distributed loss function and the Newton and L-BFGS solvers."""

import numpy as np
import pytest

from tests.comparison import sorted_rows
from tests.samples import make_df, make_incident
from tocsin.model import loss
from tocsin.model.classifier import ModelError, score
from tocsin.model.features import SLOTS
from tocsin.model.storage import load_model, save_model
from tocsin.model.training import TrainingOptions, TrainingSet, fit_classifier
from tocsin.sources.records import local_table
from tocsin.sources.tables import read_table


def reference_objective(weights, features, labels, class_weights, penalty):
    margins = weights[:, 0] + features @ weights[:, 1:].T
    losses = (
        np.logaddexp.reduce(margins, axis=1) - margins[np.arange(len(labels)), labels]
    )
    mean_loss = np.average(losses, weights=class_weights[labels])
    return mean_loss + penalty / 2 * (weights[:, 1:] ** 2).sum()


def test_tree_aggregated_loss_and_derivatives_match_finite_differences(
    spark, monkeypatch
):
    monkeypatch.setattr(loss, "_FAN_IN", 2)
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (3000, 2)) / 2
    labels = rng.integers(0, 3, 3000)
    rows = [(7, int(label), *map(float, row)) for label, row in zip(labels, features)]
    matrix_df = local_table(
        spark, [*rows, (8, 0, 99.0, 99.0)], "m int, y int, a double, b double"
    )
    standardisation = loss.Standardisation(np.array([2.0, 1.0]), np.array([0.5, 1.0]))
    class_weights = np.array([1.0, 2.0, 0.5])
    objective = loss.Objective(
        7, standardisation, np.bincount(labels), class_weights, penalty=0.1
    )
    weights = rng.normal(size=(3, 3))
    blocks = loss.pack_blocks(
        matrix_df.repartition(5), {7: standardisation, 8: standardisation}
    )
    result = loss.evaluate(blocks, {0: loss.EvaluationRequest(objective, weights)})[0]

    def loss_at(delta):
        standardised = (features - standardisation.means) * standardisation.factors
        return reference_objective(
            weights + delta, standardised, labels, class_weights, 0.1
        )

    steps = 1e-3 * np.eye(9).reshape(9, 3, 3)
    second_diffs = [
        [
            loss_at(a + b) - loss_at(a - b) - loss_at(b - a) + loss_at(-a - b)
            for a in steps
        ]
        for b in steps
    ]
    assert result.loss == pytest.approx(loss_at(0))
    np.testing.assert_allclose(
        result.gradient, [(loss_at(a) - loss_at(-a)) / 2e-3 for a in steps], atol=1e-5
    )
    np.testing.assert_allclose(result.hessian, np.array(second_diffs) / 4e-6, atol=1e-5)

    monkeypatch.setattr(loss, "COUPLED_CLASSES", 1)
    direction = rng.normal(size=(3, 3))
    blockwise = loss.evaluate(
        blocks, {0: loss.EvaluationRequest(objective, weights, [direction])}
    )[0]
    diagonal_blocks = [result.hessian[i : i + 3, i : i + 3] for i in (0, 3, 6)]
    np.testing.assert_allclose(
        [blockwise.hessian, *blockwise.own_blocks], diagonal_blocks, atol=1e-5
    )
    np.testing.assert_allclose(
        blockwise.products, [result.hessian @ direction.ravel()], atol=1e-5
    )


@pytest.fixture(scope="module")
def training_set(spark, small_data):
    df = read_table(spark, small_data, "training_incidents")
    return TrainingSet.prepare(df)


def fitted_objective(training_set, **options):
    options = TrainingOptions(**options)
    model = training_set.fit(options)[0]
    matrix_pdf = training_set.matrix.toPandas()
    scale_factors = [1 / std_dev if std_dev else 0 for std_dev in model.std_devs]
    labels = matrix_pdf.label.to_numpy()
    features = matrix_pdf.iloc[:, 2:].to_numpy() * scale_factors
    class_weights = (
        1 / np.bincount(labels) if options.balanced else np.ones(len(model.classes))
    )
    weights = np.column_stack([model.intercepts, model.coefficients])
    return reference_objective(
        weights, features, labels, class_weights, options.penalty
    )


def test_newton_loss_does_not_exceed_mllib_loss(training_set):
    mllib_loss = fitted_objective(training_set, solver="l-bfgs")
    assert (
        0.98 * mllib_loss
        < fitted_objective(training_set, solver="newton")
        <= mllib_loss
    )


def test_solvers_reach_same_optimum_with_regularisation_and_class_weights(training_set):
    mllib_loss = fitted_objective(
        training_set, solver="l-bfgs", penalty=0.05, balanced=True
    )
    newton_loss = fitted_objective(
        training_set, solver="newton", penalty=0.05, balanced=True
    )
    assert newton_loss == pytest.approx(mllib_loss, rel=1e-5)


@pytest.mark.parametrize("solver", ["newton", "l-bfgs"])
def test_single_class_model_always_predicts_that_class(spark, solver):
    df = make_df(
        spark, [make_incident(1), make_incident(2, attacktype1_txt=None, nkill="9")]
    )
    scored_df = score(df, fit_classifier(df, TrainingOptions(solver=solver)))
    assert (
        sorted_rows(scored_df.select("predicted_label", "confidence"))
        == [("raid", 1.0)] * 2
    )


def test_weights_are_finite_for_separable_data_with_extreme_outlier(spark):
    incidents = [
        make_incident(n, nkill=str(n), attacktype1_txt="ab"[n > 4]) for n in range(10)
    ]
    incidents = make_df(
        spark, [*incidents, make_incident(10, attacktype1_txt="a", nwound="9" * 200)]
    )
    model = fit_classifier(incidents)
    assert np.isfinite(model.coefficients).all() and np.isfinite(model.intercepts).all()
    assert score(incidents, model).where("predicted_label <> attacktype1_txt").isEmpty()


@pytest.mark.parametrize("n_classes", [64, 65])
def test_training_converges_to_optimum_with_many_classes(spark, n_classes):
    """With three feature patterns and three parameters per class, minimum loss is the conditional entropy."""
    rng = np.random.default_rng(n_classes)
    counts = rng.integers(1, 30, (3, n_classes))
    rows = [
        make_incident(
            0,
            nkill=str(pattern % 2),
            nwound=str(pattern // 2),
            attacktype1_txt=f"t{label}",
        )
        for (pattern, label), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    optimum = (
        -(counts * np.log(counts / counts.sum(axis=1, keepdims=True))).sum()
        / counts.sum()
    )
    assert fitted_objective(TrainingSet.prepare(make_df(spark, rows))) == pytest.approx(
        optimum, rel=1e-5
    )


def test_train_load_and_score_with_over_1000_classes(spark, tmp_path):
    df = make_df(
        spark,
        [
            make_incident(n, nkill=str(n % 2), attacktype1_txt=str(n))
            for n in range(1001)
        ],
    )
    save_model(fit_classifier(df, TrainingOptions(max_iterations=8)), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    scored_pdf = score(df.where("incident_id < 4"), model).toPandas()
    margins = scored_pdf[list(SLOTS)].to_numpy() @ np.transpose(
        model.unscaled_coefficients()
    )
    exp_margins = np.exp(margins + model.intercepts)
    np.testing.assert_allclose(
        np.stack(scored_pdf.probabilities),
        exp_margins / exp_margins.sum(axis=1)[:, None],
    )
    assert list(scored_pdf.predicted_label.astype(int) % 2) == list(
        scored_pdf.incident_id % 2
    )
    assert list(scored_pdf.confidence) == pytest.approx([1 / 500] * 4, rel=0.05)


def test_training_requires_labelled_rows(spark):
    with pytest.raises(ModelError, match="no labelled rows"):
        fit_classifier(make_df(spark, [make_incident(1, attacktype1_txt=None)]))

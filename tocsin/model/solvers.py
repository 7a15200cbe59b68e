"""Newton and L-BFGS solvers for the softmax loss. Each iteration is one full pass over the data.

Newton's method is the default for any number of classes. With a dozen classes it converges in 15
to 40 passes, shared by all the models being fitted. MLlib's L-BFGS is opt-in: it reaches its
100-iteration limit for each model and stops at a higher loss.

Both return one weight matrix per objective, with one row per class: the intercept followed by the
coefficients of the scaled but uncentred features.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.concurrency import run_concurrently
from tocsin.model.features import feature_vector, scale_features
from tocsin.model.loss import (
    COUPLED_CLASSES,
    LossEvaluation,
    Objective,
    EvaluationRequest,
    evaluate,
    pack_blocks,
)
from tocsin.model.vocabulary import MODEL_NO

# Limit on the combined Hessian size of the objectives batched into one pass.
_HESSIAN_BYTES_PER_PASS = 64 * 1024 * 1024


def solve_by_newton(
    matrix: DataFrame,
    objectives: Sequence[Objective],
    max_iterations: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Minimise the objectives with the damped Newton method."""
    blocks = pack_blocks(matrix, {o.model_no: o.standardisation for o in objectives})
    n_classes, n_terms = max(objective.shape for objective in objectives)
    n_hessian_blocks = min(n_classes, COUPLED_CLASSES) ** 2 + n_classes
    batch_size = max(1, _HESSIAN_BYTES_PER_PASS // (8 * n_hessian_blocks * n_terms**2))
    solutions = []
    for start in range(0, len(objectives), batch_size):
        searches = [
            _LevenbergMarquardtSearch(o, tolerance)
            for o in objectives[start : start + batch_size]
        ]
        for _ in range(max_iterations):
            requests = {
                i: search.probe()
                for i, search in enumerate(searches)
                if not search.done
            }
            if not requests:
                break
            for i, evaluation in evaluate(blocks, requests).items():
                searches[i].advance(evaluation)
        solutions += [search.uncentred_weights() for search in searches]
    return solutions


def solve_by_lbfgs(
    matrix: DataFrame,
    objectives: Sequence[Objective],
    max_iterations: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Minimise the objectives with MLlib's ``LogisticRegression``."""

    def solve(objective: Objective) -> np.ndarray:
        if len(objective.class_counts) == 1:
            return np.zeros(objective.shape)
        model_df = matrix.filter(F.col(MODEL_NO) == objective.model_no)
        std_devs = [
            1 / factor if factor else 0.0
            for factor in objective.standardisation.factors
        ]
        train_df = scale_features(model_df, std_devs).select(
            "label",
            feature_vector().alias("features"),
            F.get(F.lit(objective.class_weights.tolist()), "label").alias("weight"),
        )
        lr_model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=objective.penalty,
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(train_df)
        return np.column_stack(
            [lr_model.interceptVector, lr_model.coefficientMatrix.toArray()]
        )

    return run_concurrently(
        matrix.sparkSession, [partial(solve, o) for o in objectives]
    )


class _LevenbergMarquardtSearch:
    """Levenberg-Marquardt search for one objective, initialised from a warm start or class priors.

    Damping decreases while the loss falls as the quadratic model predicts, and increases sharply
    when a step overshoots, which a few mass-casualty outliers can cause. Rare classes have low
    curvature and are damped less, so they converge as fast as common ones. The search stops when
    the predicted relative loss reduction of a lightly damped step is within ``tolerance``.
    """

    _FIRST_DAMPING, _WARM_DAMPING, _LEAST_DAMPING = 0.3, 1e-3, 1e-9
    _EASING, _TIGHTENING = 5.0, 32.0
    _REMEMBERED_STEPS = 8

    def __init__(self, objective: Objective, tolerance: float):
        self.objective = objective
        self.done = False
        # A class may have an index but no rows if the vocabulary was fitted before the split.
        priors = np.maximum(objective.class_counts * objective.class_weights, 1e-3)
        priors = priors / priors.sum()
        self.trial = np.zeros(objective.shape)
        self.trial[:, 0] = np.log(priors)
        self._tolerance = tolerance
        self._stiffness = np.repeat(np.sqrt(priors), self.trial.shape[1])
        self._damping = self._FIRST_DAMPING
        if objective.start is not None:
            self.trial, self._damping = objective.start, self._WARM_DAMPING
        self._weights = self.trial
        self._steps: list[np.ndarray] = []
        self._best: LossEvaluation | None = None
        self._directions = np.empty((0, self.trial.size))
        self._promised = 0.0

    def probe(self) -> EvaluationRequest:
        """Build the next request, omitting Hessian-vector products if the full Hessian is known."""
        directions = self._steps if len(self.trial) > COUPLED_CLASSES else []
        return EvaluationRequest(self.objective, self.trial, directions)

    def advance(self, evaluation: LossEvaluation) -> None:
        """Accept or reject ``trial`` from its evaluation, then compute the next trial weights."""
        if self._best is not None:
            loss_reduction = self._best.loss - evaluation.loss
            if loss_reduction > 0.8 * self._promised:
                self._damping = max(self._damping / self._EASING, self._LEAST_DAMPING)
            elif loss_reduction < 0.1 * self._promised:
                self._damping *= self._TIGHTENING
        if self._best is None or evaluation.loss < self._best.loss:
            self._weights, self._best = self.trial, evaluation
            self._directions = np.reshape(
                self.probe().directions, (-1, self.trial.size)
            )

        loss = self._best.loss
        gradient = self._best.gradient
        damping = self._damping * self._stiffness
        step = _newton_step(self._best, damping, self._directions)
        self._steps = [step.reshape(self.trial.shape), *self._steps][
            : self._REMEMBERED_STEPS
        ]
        self.trial = self._weights - self._steps[0]
        self._promised = abs(step @ (gradient + damping * step)) / 2
        is_lightly_damped = self._damping <= self._FIRST_DAMPING
        self.done = is_lightly_damped and self._promised <= self._tolerance * max(
            loss, 1.0
        )

    def uncentred_weights(self) -> np.ndarray:
        means, factors = self.objective.standardisation
        weights = self._weights.copy()
        weights[:, 0] -= weights[:, 1:] @ (means * factors)
        return weights


def _newton_step(
    evaluation: LossEvaluation, damping: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Solve ``(hessian + damping) @ step = gradient``.

    The solve is exact in the subspace spanned by ``directions`` (the recent steps) and uses the
    known Hessian blocks in its complement (Gratton, Sartenaer and Tshimanga, 2011). If the blocks
    cover the full Hessian, the result is exact for any directions.
    """
    n_coupled = len(evaluation.hessian)
    n_terms = evaluation.own_blocks.shape[-1]
    products = evaluation.products + damping * directions
    norms = np.sqrt(np.abs((directions * products).sum(axis=1, keepdims=True))) + 1e-300
    directions = directions / norms
    products = products / norms
    subspace_inv = np.linalg.pinv(directions @ products.T, 1e-8)
    subspace_step = subspace_inv @ directions @ evaluation.gradient

    coupled_rhs, rare_rhs = np.split(
        evaluation.gradient - subspace_step @ products, [n_coupled]
    )
    diag_blocks = evaluation.own_blocks + damping[n_coupled:].reshape(
        -1, n_terms, 1
    ) * np.eye(n_terms)
    block_step = np.append(
        np.linalg.solve(evaluation.hessian + np.diag(damping[:n_coupled]), coupled_rhs),
        np.linalg.solve(diag_blocks, rare_rhs.reshape(-1, n_terms, 1)),
    )
    return (
        block_step + (subspace_step - subspace_inv @ products @ block_step) @ directions
    )

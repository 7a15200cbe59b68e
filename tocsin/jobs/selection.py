"""Model selection and validation: cross-validation, backtesting and promotion."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs.training import read_labelled
from tocsin.model.classifier import PREDICTED, Model, score
from tocsin.model.evaluation import accuracy
from tocsin.model.family import ModelFamily, predict_features, predict_with_family
from tocsin.model.features import assemble_features
from tocsin.model.storage import load_model, save_model
from tocsin.model.training import TrainingOptions, TrainingSet, fit_classifier
from tocsin.model.vocabulary import MODEL_NO, MODEL_NOS
from tocsin.operators.cleaning import drop_unlabeled
from tocsin.operators.splitting import TEST, TRAIN, filter_split, with_fold, with_split
from tocsin.schema import FEATURES, INCIDENT_ID, TARGET
from tocsin.sources.records import local_table
from tocsin.sources.scratch import materialise
from tocsin.sources.tables import Source, read_input

PENALTIES = (0.0, 0.001, 0.01)


def cross_validate_penalty(
    spark: SparkSession,
    source: Source,
    model: str,
    *,
    input_format: str = "parquet",
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 3,
) -> DataFrame:
    """Select the penalty by cross-validation, refit on all rows and save the result at ``model``.

    Returns the accuracy of each penalty on each fold. The ``chosen`` penalty has the most correct
    predictions overall, with ties going to the larger penalty. All folds and penalties share the
    same passes over the data.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    rows = with_fold(read_labelled(spark, source, input_format), n_folds)
    other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))
    training_set = TrainingSet.prepare(rows.withColumn(MODEL_NOS, other_folds))
    trials = list(product(penalties, range(n_folds)))
    families = dict(zip(penalties, training_set.fit_penalties(penalties)))
    models = {
        trial_no: families[penalty][fold]
        for trial_no, (penalty, fold) in enumerate(trials)
        if fold in families[penalty]
    }

    # Encode each row once, with vocabularies fitted without it, then score it for every penalty.
    held_out = assemble_features(
        rows.withColumn(MODEL_NO, F.col("fold")), training_set.vocabulary
    )
    fold_trials = F.expr(f"explode(sequence(fold, {len(trials) - 1}, {n_folds}))")
    predictions = predict_features(
        held_out.withColumn(MODEL_NO, fold_trials),
        ModelFamily.of(training_set.vocabulary, models),
    )
    n_test, n_correct = Counter(), Counter()
    for trial_no, n_rows, n_trial_correct, _ in accuracy(
        predictions, MODEL_NO
    ).collect():
        penalty, fold = trials[trial_no]
        n_test[fold], n_correct[penalty, fold] = n_rows, n_trial_correct

    _, best_penalty = max(
        (sum(n_correct[p, fold] for fold in range(n_folds)), p) for p in penalties
    )
    scores = local_table(
        spark,
        [
            (p, fold, n_test.total(), n_test[fold], n_correct[p, fold])
            for p, fold in trials
        ],
        "penalty double, fold int, n_labelled bigint, n_test bigint, n_correct bigint",
    ).withColumns(
        {
            "accuracy": F.try_divide("n_correct", "n_test"),
            "chosen": F.col("penalty") == best_penalty,
        }
    )
    warm_start = next(iter(families[best_penalty].values()))
    refitted = fit_classifier(
        rows, TrainingOptions(penalty=best_penalty), start=warm_start
    )
    save_model(refitted, model, notes={"cross_validation": scores})
    return scores


def backtest_by_year(
    spark: SparkSession,
    source: Source,
    *,
    input_format: str = "parquet",
    n_years: int = 5,
) -> DataFrame:
    """Predict each of the latest years with a model trained only on the years before it.

    Returns the labelled incidents of those years with ``n_train`` and ``predicted_label``. The
    earliest year has no prior training data, so it is never tested.
    """
    rows = read_labelled(spark, source, input_format).filter("iyear IS NOT NULL")
    latest_years = (
        rows.select("iyear").distinct().orderBy(F.desc("iyear")).limit(n_years + 1)
    )
    test_years = [year for (year,) in latest_years.collect()][:-1]
    if not test_years:
        null_cols = {
            "n_train": F.expr("bigint(NULL)"),
            PREDICTED: F.expr("string(NULL)"),
        }
        return rows.filter("false").withColumns(null_cols)

    # Test years are in descending order, so each row is training data for the first n_models.
    n_models = F.expr(" + ".join(f"int(iyear < {year})" for year in test_years))
    train_model_nos = F.slice(F.lit(list(range(len(test_years)))), 1, n_models)
    training_set = TrainingSet.prepare(rows.withColumn(MODEL_NOS, train_model_nos))
    n_train = [training_set.n_rows(model_no) for model_no in range(len(test_years))]
    test_model_no = F.array_position(F.lit(test_years), F.col("iyear")).cast("int") - 1
    test_rows = rows.filter(F.col("iyear").isin(test_years)).withColumn(
        MODEL_NO, test_model_no
    )
    return (
        predict_with_family(
            test_rows, ModelFamily.of(training_set.vocabulary, training_set.fit())
        )
        .withColumn("n_train", F.get(F.lit(n_train), MODEL_NO).cast("bigint"))
        .drop(MODEL_NO)
    )


@dataclass(frozen=True)
class Contest:
    """Champion/challenger comparison of a saved model and a newly fitted candidate.

    Both are evaluated on rows held out from the candidate's training data. ``predictions`` has
    each incident's ``split``, ``saved_label`` and ``candidate_label``.
    """

    saved: Model
    candidate: Model
    predictions: DataFrame
    n_test: int
    n_saved_correct: int
    n_candidate_correct: int

    @classmethod
    def hold(cls, incidents: DataFrame, saved_model: Model) -> "Contest":
        """Fit a candidate on the training split and evaluate both models on the test split.

        Unlabelled incidents and duplicates are dropped first.
        """
        deduplicated = (
            drop_unlabeled(incidents).select(INCIDENT_ID, TARGET, *FEATURES).distinct()
        )
        rows = with_split(
            materialise(_with_prediction(deduplicated, saved_model, "saved_label"))
        )
        candidate = fit_classifier(filter_split(rows, TRAIN))
        predictions = _with_prediction(rows, candidate, "candidate_label").drop(
            *FEATURES
        )
        test_counts = filter_split(predictions, TEST).selectExpr(
            "count(*)",
            f"count_if(saved_label = {TARGET})",
            f"count_if(candidate_label = {TARGET})",
        )
        return cls(saved_model, candidate, predictions, *test_counts.first())

    @property
    def promoted(self) -> bool:
        """Whether the candidate is strictly more accurate than the saved model."""
        return self.n_candidate_correct > self.n_saved_correct

    @property
    def winner(self) -> Model:
        return self.candidate if self.promoted else self.saved

    def summary(self) -> str:
        """Return a one-line summary of the comparison."""
        return (
            f"Of {self.n_test} held-out incidents, the candidate got {self.n_candidate_correct}"
            f" right and the saved model {self.n_saved_correct}:"
            f" {'promoted' if self.promoted else 'not promoted'}"
        )

    def publish(self, path: str, load_id: str = "") -> None:
        """Save the selected model along with a ``promotion`` table of both test accuracies."""
        metrics = local_table(
            self.predictions.sparkSession,
            [
                (
                    self.n_test,
                    self.n_saved_correct,
                    self.n_candidate_correct,
                    self.promoted,
                )
            ],
            "n_test bigint, saved bigint, candidate bigint, promoted boolean",
        ).selectExpr(
            "n_test",
            "try_divide(saved, n_test) AS saved_accuracy",
            "try_divide(candidate, n_test) AS candidate_accuracy",
            "promoted",
        )
        save_model(self.winner, path, notes={"promotion": metrics}, load_id=load_id)


def retrain_and_promote(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    input_format: str = "parquet",
) -> Contest:
    """Retrain on current incidents and publish the better model at ``output``.

    ``output`` may be ``model`` itself: scoring jobs keep loading the old model until the new
    version is complete.
    """
    comparison = Contest.hold(
        read_input(spark, source, input_format), load_model(spark, model)
    )
    comparison.publish(output)
    return comparison


def _with_prediction(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    return score(df, model).select(*df.columns, F.col(PREDICTED).alias(output_col))

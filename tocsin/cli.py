"""Command-line interface: ``python -m tocsin <command> --help``.

Each command's options are named after the parameters of the job that it runs. The master, memory
and ``spark.checkpoint.dir`` come from the Spark configuration, as with any Spark application.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tocsin.jobs import incremental, publishing, scoring, selection, training
from tocsin.model.classifier import ModelError
from tocsin.model.training import SOLVERS, TrainingOptions
from tocsin.model.tree import TreeOptions
from tocsin.plans.catalog import named_queries
from tocsin.sources.csv_files import write_csv
from tocsin.sources.store import read_stored, replace_table
from tocsin.sources.tables import INPUT_FORMATS, read_input
from tocsin.streaming import (
    alerts,
    ingest,
    learning,
    monitors,
    predictions,
    service,
    totals,
)
from tocsin.streaming.runtime import Pace, await_all

_MAX_DISPLAY_ROWS = 40
# Job parameters that group several CLI options into a single options object.
_OPTION_GROUPS = {"pace": Pace, "options": TrainingOptions, "growth": TreeOptions}


def json_object(text: str) -> dict:
    """Parse the value of an option that must be a JSON object."""
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError(text)
    return value


OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"required": True, "help": "location of the input"},
    "model": {"required": True, "help": "location of the model"},
    "output": {"required": True, "help": "location to write to"},
    "rules": {"required": True, "help": "location of the watch rules"},
    "training": {
        "required": True,
        "help": "location of the incidents that define what is usual",
    },
    "input_format": {"choices": INPUT_FORMATS, "help": "format of the input (parquet)"},
    "single_file": {"action": "store_true", "help": "write one file instead of many"},
    "penalty": {"type": float, "help": "strength of the L2 penalty (0)"},
    "balanced": {
        "action": "store_true",
        "help": "give every attack type the same weight",
    },
    "solver": {"choices": list(SOLVERS), "help": "how to fit (newton)"},
    "fit_on": {
        "choices": training.FIT_ON,
        "help": "rows that give the codes and scales (train)",
    },
    "stages": {"help": "also export the model as MLlib stage folders at this location"},
    "min_value_rows": {
        "type": int,
        "help": "rows below which a value counts as unseen (20)",
    },
    "min_leaf_rows": {
        "type": int,
        "help": "fewest rows in a leaf (a third of the root of all)",
    },
    "max_depth": {"type": int, "help": "most levels of the tree (12)"},
    "penalties": {
        "type": float,
        "nargs": "+",
        "help": "penalties to compare (0 0.001 0.01)",
    },
    "n_folds": {"type": int, "help": "number of folds (3)"},
    "n_years": {"type": int, "help": "number of years to test (5)"},
    "min_rows": {
        "type": int,
        "help": "training rows that earn a region its own model (500)",
    },
    "min_count": {"type": int, "help": "fewest incidents that make a surge (3)"},
    "factor": {
        "type": float,
        "help": "how many times the baseline a surge exceeds (3)",
    },
    "weeks": {"type": int, "help": "number of weeks to look back over"},
    "alert_rate": {
        "type": float,
        "help": "share of usual incidents that may alert (0.005)",
    },
    "window": {"type": int, "help": "number of recent micro-batches to learn from (8)"},
    "interval": {
        "help": "keep running, with a micro-batch this often, such as '30 seconds'"
    },
    "max_files": {"type": int, "help": "most files per micro-batch"},
    "max_bytes": {
        "type": int,
        "help": "most bytes per micro-batch, without --max-files (64 GiB)",
    },
    "record": {
        "required": True,
        "type": json_object,
        "help": "the 16 fields as a JSON object",
    },
    "name": {"required": True, "choices": list(named_queries()), "metavar": "NAME"},
    "data_dir": {"required": True, "help": "folder that holds the tables"},
    "save": {"help": "store the whole result at this location"},
}


def predict_one(spark: SparkSession, record: dict, model: str) -> None:
    """Print the full prediction for a single record as JSON, including all class probabilities."""
    prediction = scoring.predict_records(spark, [record], model).first()
    print(json.dumps(prediction.asDict(), ensure_ascii=False))


def export_correct(spark: SparkSession, **arguments: Any) -> DataFrame:
    """Score incidents, export the correctly predicted rows as CSV and preview them."""
    return scoring.preview(scoring.export_correct_predictions(spark, **arguments))


def export_csv(
    spark: SparkSession, source: str, output: str, single_file: bool = False
) -> None:
    """Export a table as CSV files that round-trip without data loss."""
    write_csv(read_input(spark, source), output, single_file=single_file)


def show_table(spark: SparkSession, source: str) -> DataFrame:
    """Print the first rows of a table that a job has written."""
    return read_stored(spark, source)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a data directory."""
    return named_queries()[name](spark, data_dir)


_BATCH_OPTIONS = "source input_format"
_STREAM_OPTIONS = "source output interval max_files max_bytes"

COMMANDS: dict[str, tuple[Callable[..., Any], str]] = {
    "clean": (publishing.publish_clean_table, f"{_BATCH_OPTIONS} output"),
    "train": (
        training.train,
        f"{_BATCH_OPTIONS} model penalty balanced solver fit_on stages",
    ),
    "train-tree": (
        training.train_tree,
        f"{_BATCH_OPTIONS} model min_value_rows min_leaf_rows max_depth",
    ),
    "train-per-region": (training.train_per_region, f"{_BATCH_OPTIONS} model min_rows"),
    "cross-validate": (
        selection.cross_validate_penalty,
        f"{_BATCH_OPTIONS} model penalties n_folds",
    ),
    "backtest": (selection.backtest_by_year, f"{_BATCH_OPTIONS} n_years save"),
    "promote": (selection.retrain_and_promote, f"{_BATCH_OPTIONS} model output"),
    "import-model": (training.import_model, "source model"),
    "predict": (scoring.batch_predict, f"{_BATCH_OPTIONS} model output"),
    "predict-records": (scoring.predict_records, f"{_BATCH_OPTIONS} model save"),
    "predict-one": (predict_one, "record model"),
    "export-correct": (export_correct, f"{_BATCH_OPTIONS} model output single_file"),
    "export-csv": (export_csv, "source output single_file"),
    "training-reports": (
        publishing.publish_training_reports,
        f"{_BATCH_OPTIONS} output",
    ),
    "dataset-reports": (
        publishing.publish_dataset_reports,
        f"{_BATCH_OPTIONS} model output",
    ),
    "upsert-predictions": (
        incremental.upsert_predictions,
        f"{_BATCH_OPTIONS} model output",
    ),
    "rescore": (incremental.rescore_predictions, f"{_BATCH_OPTIONS} model output"),
    "merge-totals": (incremental.merge_report_totals, f"{_BATCH_OPTIONS} output"),
    "stream-ingest": (ingest.stream_csv_ingest, _STREAM_OPTIONS),
    "stream-service": (service.stream_live_service, f"{_STREAM_OPTIONS} model rules"),
    "stream-predict": (predictions.stream_predict, f"{_STREAM_OPTIONS} model"),
    "stream-reports": (totals.stream_reports, _STREAM_OPTIONS),
    "stream-daily-casualties": (totals.stream_daily_casualties, _STREAM_OPTIONS),
    "stream-accuracy": (
        monitors.stream_accuracy_monitor,
        f"{_STREAM_OPTIONS} model weeks",
    ),
    "stream-request-health": (
        monitors.stream_request_health,
        f"{_STREAM_OPTIONS} model",
    ),
    "stream-rule-alerts": (alerts.stream_rule_alerts, f"{_STREAM_OPTIONS} rules"),
    "stream-casualty-alerts": (
        alerts.stream_casualty_alerts,
        f"{_STREAM_OPTIONS} training",
    ),
    "stream-anomalies": (
        alerts.stream_anomaly_alerts,
        f"{_STREAM_OPTIONS} training alert_rate",
    ),
    "stream-surges": (
        alerts.stream_country_surges,
        f"{_STREAM_OPTIONS} min_count factor weeks",
    ),
    "stream-retrain": (learning.stream_retrain, f"{_STREAM_OPTIONS} model window"),
    "query": (run_query, "name data_dir save"),
    "show": (show_table, "source"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="tocsin", description="Incident analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def parse_arguments(argv: Sequence[str] | None) -> dict[str, Any]:
    """Parse ``argv`` into the ``job`` to run, its keyword arguments and any ``save`` path."""
    arguments = vars(build_parser().parse_args(argv))
    for parameter, options_cls in _OPTION_GROUPS.items():
        provided = [
            name
            for name in inspect.signature(options_cls).parameters
            if name in arguments
        ]
        if provided:
            arguments[parameter] = options_cls(
                **{name: arguments.pop(name) for name in provided}
            )
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    arguments = parse_arguments(argv)
    job = arguments.pop("job")
    save_path = arguments.pop("save", None)
    spark = SparkSession.builder.appName(f"tocsin {job.__name__}").getOrCreate()
    try:
        result = job(spark, **arguments)
    except ModelError as error:
        raise SystemExit(f"tocsin: {error}") from error
    if isinstance(result, DataFrame):
        (replace_table(result, save_path) if save_path else result).show(
            _MAX_DISPLAY_ROWS, truncate=400
        )
    elif isinstance(result, StreamingQuery):
        await_all(result)
    elif isinstance(result, list):
        await_all(*result)
    elif result is not None:
        print(result.summary())

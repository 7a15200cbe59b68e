"""Tests for the command-line interface."""

import inspect
import json

import pytest

from tests.comparison import sorted_rows
from tests.samples import make_request, make_incident, write_parquet
from tocsin import cli
from tocsin.model.training import TrainingOptions
from tocsin.sources.store import read_stored
from tocsin.streaming.runtime import Pace

SAMPLE_VALUES = {
    "input_format": "csv",
    "solver": "newton",
    "fit_on": "all",
    "name": "accuracy",
    "record": "{}",
}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_all_options_bind_to_job_parameters(command):
    argv = [command]
    for option in cli.COMMANDS[command][1].split():
        argv.append(f"--{option.replace('_', '-')}")
        if "action" not in cli.OPTIONS[option]:
            argv.append(SAMPLE_VALUES.get(option, "1"))
    arguments = cli.parse_arguments(argv)
    arguments.pop("save", None)
    inspect.signature(arguments.pop("job")).bind(None, **arguments)


def test_parser_builds_option_objects_and_preserves_defaults():
    train_args = cli.parse_arguments(
        "train --source s --model m --penalty 0.5 --balanced".split()
    )
    assert train_args["options"] == TrainingOptions(penalty=0.5, balanced=True)
    surge_args = cli.parse_arguments(
        "stream-surges --source s --output o --max-files 2".split()
    )
    assert surge_args["pace"] == Pace(max_files=2) and "weeks" not in surge_args


def test_train_then_predict_one_record(spark, tmp_path, capsys):
    rows = [
        make_incident(n, nkill=str(n % 2), attacktype1_txt=f"type{n % 2}")
        for n in range(50)
    ]
    source = write_parquet(tmp_path / "in.parquet", rows)
    model_path = str(tmp_path / "model")
    cli.main(["train", "--source", source, "--model", model_path, "--penalty", "0.1"])
    assert capsys.readouterr().out == "Held-out accuracy: 1.0000\n"
    cli.main(
        [
            "predict-one",
            "--model",
            model_path,
            "--record",
            json.dumps(make_request(nkill=1)),
        ]
    )
    prediction = json.loads(capsys.readouterr().out)
    assert (prediction["predicted_label"], len(prediction["probabilities"])) == (
        "type1",
        2,
    )


def test_stream_command_processes_available_input_before_exiting(spark, tmp_path):
    source = write_parquet(tmp_path / "in.parquet", [make_incident(1)])
    output = tmp_path / "out"
    cli.main(["stream-reports", "--source", source, "--output", str(output)])
    assert sorted_rows(read_stored(spark, str(output / "top_attack_types"))) == [
        (1, "raid", 1)
    ]


def test_query_command_saves_result(spark, small_data, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "top_weapons",
            "--data-dir",
            small_data,
            "--save",
            str(tmp_path),
        ]
    )
    assert read_stored(spark, str(tmp_path)).count() == 10

"""Synthetic test data. Many rows are intentionally dirty or corrupted."""

import csv
import datetime
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.schema import (
    CATEGORIES,
    DATE_FIELDS,
    FEATURES,
    INCIDENT_SCHEMA,
    MEASURES,
    RECEIVED_INCIDENT_SCHEMA,
    RULE_CONDITIONS,
    TABLES,
    TARGET,
)

HEADER = ",".join(INCIDENT_SCHEMA.names)
START = datetime.datetime(2024, 1, 1)

# The last two values sort differently by code point than by UTF-16 code unit.
_TEXTS = [
    "a",
    "b",
    "A",
    "a ",
    "",
    " ",
    "Unknown",
    "é",
    "e\u0301",
    'x,"y"',
    "ﬁ",
    "\U0001f525",
]
_LABELS = ["raid", "blast", "hoax", "Unknown", "Raid", "", "novel"]
_COUNTS = ["0", "1", "2", "7", "03", "2.5", ".5", "5.", "0.25", "40", "1000000"]
_EDGE_CASE_COUNTS = [
    "",
    "+3",
    "3e0",
    "-9",
    "-0",
    "12+",
    "1,200",
    "1.2.3",
    ".",
    "NaN",
    "Infinity",
    "1d",
]
_SPACED_COUNTS = [" 4", "4 ", "4\n", "\t4", "\xa04", "٣"]
_INTEGER_INPUTS = [
    None,
    " 7",
    "+7",
    "007",
    "-7",
    "7.0",
    " ",
    "2147483647",
    "2147483648",
]
_SUMMARIES = [
    None,
    "",
    " pad ",
    'a "quote", too',
    "back\\",
    "two\nlines",
    "\r\n",
    "z" * 20_000,
]
_MALFORMED_LINES = [
    "",
    "   ",
    HEADER,
    "17,2020",
    '18,2020,1,1,a,b,c,d,"never closed, as the line was cut',
    'and its other half",raid,a,a,a,0,0,0,0,0,0',
    '19,2020,1,1,a,b,c,"',
    '20,2020,1,1,a,b,c,d,"ends in a comma,",raid,a,a,a,0,0,0,0,0,"',
    "21,2020,1,1,a,b,c,d,one comma, too many,raid,a,a,a,0,0,0,0,0,0",
    "+22,-2020,007,,a,b,c,d,back\\,raid,a,a,a,NaN, 1e3 ,3000000000,.5,5.,",
    "23,2020.0,1,1,a,b,c,d,,raid,a,a,a,0,0,0,0,0,0",
    "24,٣,1,1,a,b,c,d,\x1f,raid,a,a,a,0,0,0,0,0,0",
    "25,2147483648, 1,1,a,b,c,d,,raid,a,a,a,0,0,0,0,0,0",
    "#" + "," * 18,
    "," * 18,
    "\t",
    "  \t ",
    "\f",
    "\x1f",
]


def make_incident(incident_id: int, **overrides) -> dict:
    """Build an incident from default values and the given field overrides."""
    return {
        "incident_id": incident_id,
        **dict(zip(DATE_FIELDS, (2024, 1, 1))),
        **dict.fromkeys(CATEGORIES, "a"),
        **dict.fromkeys(MEASURES, "0"),
        TARGET: "raid",
        "received_at": START,
        **overrides,
    }


def make_request(**overrides) -> dict:
    """Build a request from valid default values and the given field overrides."""
    return {name: str(make_incident(0)[name]) for name in FEATURES} | overrides


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RECEIVED_INCIDENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(
    path: Path, rows: list[dict], schema: StructType = RECEIVED_INCIDENT_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_csv_files(folder: Path, lines: list[dict]) -> str:
    """Write ``incident_lines`` rows to files named ``<file_id>.csv``."""
    folder.mkdir(exist_ok=True)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with open(
            folder / f"{line['file_id']}.csv", "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\n")
    return str(folder)


def model_tables() -> dict[str, list[dict]]:
    """Build model tables with a constant feature and two classes whose margins always tie."""
    rng = random.Random(1)
    vocabularies = {name: rng.sample(_TEXTS, 9) for name in CATEGORIES} | {
        TARGET: _LABELS[:4]
    }
    weights = [[rng.uniform(-1, 1) for _ in range(17)] for _ in range(3)]
    return {
        "model_labels": [
            dict(feature=feature, label=label, code=code)
            for feature, labels in vocabularies.items()
            for code, label in enumerate(labels)
        ],
        "model_scales": [
            dict(
                slot=slot,
                feature=name,
                std_dev={"iyear": 3e3, "iday": 0.0}.get(name, 7.0),
            )
            for slot, name in enumerate(FEATURES)
        ][::-1],
        "model_weights": [
            dict(class_index=index, intercept=intercept, coefficients=coefficients)
            for index, (intercept, *coefficients) in enumerate([*weights, weights[2]])
        ][::-1],
    }


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, near-identical text, invalid numbers, duplicates and key skew."""
    rng = random.Random(2)
    incidents = [_edge_case_incident(rng, incident_id) for incident_id in range(300)]
    requests = [_edge_case_request(rng, request_id) for request_id in range(150)]
    rules = [
        {
            name: rng.choice([None, None, _candidate_values(name)[0], "", "Unknown"])
            for name in RULE_CONDITIONS
        }
        | {"min_casualties": rng.choice([None, 0.0, 2.5, 40.0])}
        for _ in range(40)
    ]
    return model_tables() | {
        "incidents": _with_duplicates(rng, incidents),
        "training_incidents": [
            _edge_case_incident(rng, incident_id) for incident_id in range(1000, 1300)
        ],
        "form_requests": _with_duplicates(rng, requests),
        "watch_rules": [
            rule | {"rule_id": rule_id} for rule_id, rule in enumerate([*rules, {}, {}])
        ],
        "incident_lines": _edge_case_csv_lines(rng),
    }


def learnable_tables() -> dict[str, list[dict]]:
    """Build edge-case incidents labelled by weapon type. Some are duplicated with negated IDs."""
    rng = random.Random(3)

    def make_labelled_incident(incident_id: int) -> dict:
        weapon, label = rng.choice(
            [("gun", "raid")] * 4 + [(None, "blast")] * 2 + [("", "")]
        )
        label = rng.choice([label] * 19 + [None])
        return _edge_case_incident(rng, incident_id) | {
            "weaptype1_txt": weapon,
            TARGET: label,
        }

    def make_table(first_id: int) -> list[dict]:
        rows = [
            make_labelled_incident(incident_id)
            for incident_id in range(first_id, first_id + 500)
        ]
        return rows + [row | {"incident_id": -row["incident_id"]} for row in rows[:50]]

    return model_tables() | {
        "training_incidents": make_table(1),
        "incidents": _with_duplicates(rng, make_table(1000)),
    }


def _candidate_values(name: str) -> list[str]:
    return _LABELS if name == TARGET else _TEXTS


def _edge_case_incident(rng: random.Random, incident_id: int) -> dict:
    return {
        "incident_id": incident_id,
        "iyear": rng.choice([2024] * 24 + [2023, 2023, 2021, None, 0, 1, 9999, 10000]),
        "imonth": rng.choice([1, 2, 2, 2, 2, 2, 4, None, 0, 13]),
        "iday": rng.choice([1, 2, 3, 10, 28, 29, 31, None, 0]),
        **{
            name: rng.choice(
                [_candidate_values(name)[0]] * 6 + _candidate_values(name) + [None]
            )
            for name in (*CATEGORIES, TARGET)
        },
        **{
            name: rng.choice(
                ["0", "1", None] * 12 + _COUNTS + _EDGE_CASE_COUNTS + _SPACED_COUNTS
            )
            for name in MEASURES
        },
        "nwoundus": rng.choice(["0.1", None]),
        "summary": rng.choice(_SUMMARIES),
        "received_at": _edge_case_timestamp(rng),
    }


def _edge_case_request(rng: random.Random, request_id: int) -> dict:
    fields = {name: rng.choice(["a", "a", "a", "b", "A"]) for name in CATEGORIES}
    for name in rng.sample(FEATURES, rng.choice([0, 1, 1, 3])):
        numbers = _INTEGER_INPUTS * 2 + _EDGE_CASE_COUNTS + _SPACED_COUNTS
        fields[name] = rng.choice([*_TEXTS, None] if name in CATEGORIES else numbers)
    return make_request(
        request_id=request_id, received_at=_edge_case_timestamp(rng), **fields
    )


def _edge_case_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a random timestamp within one microsecond of midnight."""
    return START + datetime.timedelta(
        days=rng.randrange(60), microseconds=rng.randint(-1, 1)
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 30) + [rows[7]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _edge_case_csv_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(record: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record.get(name) for name in INCIDENT_SCHEMA.names)
        return buffer.getvalue().replace("\r", "").replace("\n", "")

    records = [
        to_csv_line(_edge_case_incident(rng, incident_id))
        for incident_id in range(100, 160)
    ]
    files = {
        1: records[:40] + _MALFORMED_LINES + records[:3],
        2: records[40:],
        3: [],
        4: _MALFORMED_LINES[:4],
        5: [_MALFORMED_LINES[9], to_csv_line(make_incident(2**40))],
    }
    return [
        dict(file_id=file_id, line_no=line_no, line_text=text)
        for file_id, lines in files.items()
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]

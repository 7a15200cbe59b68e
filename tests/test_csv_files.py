"""Tests for CSV export and ingestion. The malformed lines are synthetic."""

import datetime
import gzip
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.samples import (
    HEADER,
    make_df,
    make_incident,
    edge_case_tables,
    write_csv_files,
)
from tocsin.plans import preparation
from tocsin.plans.common_sql import PARSED_LINES_CTES
from tocsin.schema import INCIDENT_SCHEMA
from tocsin.sources import csv_files
from tocsin.sources.records import local_table
from tocsin.sources.tables import read_input, read_table

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_incidents_round_trip_through_csv(any_session, request, data):
    folder = request.getfixturevalue(data)
    expected = read_table(any_session, folder, "incidents").replace("", None)
    assert_same_rows(preparation.write_incident_csv(any_session, folder), expected)


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    alphabet = 'a,"\\ \t\r\n#\xe9\0'
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    df = local_table(spark, zip(texts, texts), "a string, b string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(csv_files.read_export(spark, str(tmp_path / "out"), df.schema), df)


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.write_csv(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


@pytest.mark.parametrize("single_file, n_files", [(False, 4), (True, 1)])
def test_every_exported_file_has_a_header(spark, tmp_path, single_file, n_files):
    csv_files.write_csv(
        spark.range(0, 8, 1, 4), str(tmp_path / "out"), single_file=single_file
    )
    headers = [path.read_text().splitlines()[0] for path in tmp_path.glob("out/*.csv")]
    assert headers == ["id"] * n_files


def test_export_is_readable_as_job_input(spark, tmp_path):
    received_at = datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = make_df(
        spark,
        [
            make_incident(
                1, summary='two\n"lines"', nkill=" 03", received_at=received_at
            )
        ],
    )
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_input(spark, str(tmp_path / "out"), "csv-multiline"), df)
    with pytest.raises(Exception, match="spans lines"):
        read_input(spark, str(tmp_path / "out"), "csv").select("iyear").collect()


def test_large_file_is_read_in_parallel_by_default(spark, odd_data, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    df = read_table(session, odd_data, "incidents").replace("", None)
    df = df.filter(r"NOT concat_ws('', *) RLIKE '[\r\n]'")
    csv_files.write_csv(df, str(tmp_path / "out"), single_file=True)
    parsed_df = read_input(session, str(tmp_path / "out"), "csv")
    assert parsed_df.rdd.getNumPartitions() > 1
    assert_same_rows(parsed_df, df)


@pytest.mark.parametrize("multiline", [False, True])
def test_merges_files_with_different_schemas(spark, tmp_path, multiline):
    (tmp_path / "a [1].csv").write_text(
        'city,iyear\n"x,y",2020\n', encoding="utf-8-sig"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"iyear,extra,city\n2021,5,z\n"))
    (tmp_path / "empty.csv").touch()
    parsed_df = csv_files.read_csv(
        spark, str(tmp_path), INCIDENT_SCHEMA, multiline=multiline
    )
    assert sorted_rows(parsed_df) == [("x,y", 2020, None), ("z", 2021, "5")]


def test_infers_common_column_types_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("small,large,real,text,void\n1,2,3,4,\n")
    (tmp_path / "b.csv").write_text(
        "small,large,real,text,void\n-1,3000000000, 1e1,four,\n"
    )
    parsed_df = read_input(spark, str(tmp_path), "csv-inferred")
    assert [dtype for _, dtype in parsed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert sorted_rows(parsed_df) == [
        (-1, 3000000000, 10.0, "four", None),
        (1, 2, 3.0, "4", None),
    ]


def test_read_lines_skips_only_first_line_and_space_only_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    (tmp_path / "a.csv").write_text("\nfirst\n" + "\t\n  \n\f\n" * 9)
    line_counts = (
        csv_files.read_lines(session.read, str(tmp_path)).groupBy("line_text").count()
    )
    assert sorted_rows(line_counts) == [("\t", 9), ("\f", 9), ("first", 1)]


def test_parses_integers_formatted_as_decimals(spark, tmp_path):
    (tmp_path / "a.csv").write_text("iyear,imonth,iday\n2020.0, 10 ,1.5\n")
    assert sorted_rows(csv_files.read_csv(spark, str(tmp_path), INCIDENT_SCHEMA)) == [
        (2020, 10, None)
    ]


def test_matches_columns_by_name_and_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"nkill,extra,iyear\r\n3,1,2020\r\n4,2,soon\r\n")
    explicit_schema_df = csv_files.read_csv(spark, str(tmp_path), INCIDENT_SCHEMA)
    assert sorted_rows(explicit_schema_df) == [("3", "1", 2020), ("4", "2", None)]
    assert sorted_rows(csv_files.read_csv(spark, str(tmp_path))) == [
        (3, 1, "2020"),
        (4, 2, "soon"),
    ]


@pytest.mark.parametrize("bytes_per_task", ["128m", "9k"])
def test_incident_csv_is_parsed_per_line_regardless_of_partition_size(
    spark, odd_data, tmp_path, bytes_per_task
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    csv_dir = write_csv_files(tmp_path, edge_case_tables()["incident_lines"])
    parsed_df = csv_files.read_incident_csv(session, csv_dir)
    statement = (
        f"WITH {PARSED_LINES_CTES} SELECT * EXCLUDE (file_id, fields) FROM parsed_lines"
    )
    expected = run_sql(odd_data, statement)
    assert_same_rows(parsed_df, expected)
    assert_same_rows(parsed_df.select("malformed"), expected.select(["malformed"]))


def test_strips_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    line = "1,2020,1,1,a,b,c,d,one\rtwo,raid,e,f,g,0,0,0,0,0,5"
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n{line}\r\n\r\n".encode("utf-8-sig"))
    parsed_df = csv_files.read_incident_csv(spark, str(tmp_path))
    assert sorted_rows(parsed_df.select("summary", "nwoundte", "malformed")) == [
        ("one\rtwo", "5", False)
    ]


def reference_parse_line(line):
    fields = [""]
    in_quotes = False
    previous_char = None
    for char in line:
        if char == '"':
            fields[-1] += char if previous_char == '"' and not in_quotes else ""
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
        previous_char = char
    return (*[field or None for field in [*fields, "", ""][:3]], len(fields) == 3)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," \\', max_size=5), min_size=2, max_size=4), min_size=10
    )
)
def test_split_lines_handles_truncation_at_any_position(spark, records):
    def escape_field(text):
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    lines = [",".join(map(escape_field, record)) for record in records]
    prefixes = sorted({line[:end] for line in lines for end in range(1, len(line) + 1)})
    df = local_table(spark, [(prefix,) for prefix in prefixes], "line_text string")
    for line, *fields in csv_files.split_lines(df, ["a", "b", "c"]).collect():
        assert tuple(fields) == reference_parse_line(line), line

"""Tests for number and date parsing, cleaning, validation and dataset splitting."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.samples import make_request, make_df, make_incident
from tocsin.functions import parsing
from tocsin.operators import cleaning
from tocsin.operators.splitting import train_test_split, with_fold, with_split
from tocsin.operators.validation import validate_records
from tocsin.plans import preparation
from tocsin.sources.records import from_records, local_table

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "1.2.3",
    "NaN",
    "Infinity",
    "12+",
    "1,200",
    "1d",
    "4\n",
    "٣",
]


def apply_column_function(session, function, inputs, sql_type="string"):
    df = local_table(session, [(value,) for value in inputs], f"`a.b` {sql_type}")
    return [result for (result,) in df.select(function("a.b")).collect()]


def test_measure_or_zero_accepts_only_unsigned_decimals(any_session):
    expected = {"3": 3, "03": 3, "2.5": 2.5, ".5": 0.5, "5.": 5, "10000000": 1e7}
    expected |= dict.fromkeys([*INVALID_NUMBERS, "-9", "+3", "1e3", " 4", "9" * 400], 0)
    assert apply_column_function(
        any_session, parsing.measure_or_zero, expected
    ) == list(expected.values())


def test_numeric_measures_are_validated_by_value(any_session):
    values = [1e7, -1.0, math.nan, math.inf, None]
    assert apply_column_function(
        any_session, parsing.measure_or_zero, values, "double"
    ) == [1e7, 0, 0, 0, 0]
    assert apply_column_function(
        any_session, parsing.plain_number, [3, -3, 0], "int"
    ) == [3, None, 0]


def test_decimal_number_accepts_sign_exponent_and_spaces(any_session):
    expected = {"-9": -9, "+3": 3, " 1E2 ": 100, ".5": 0.5, "5.e-1": 0.5}
    expected |= dict.fromkeys([*INVALID_NUMBERS, "\t4", "1e999", "e3"])
    assert apply_column_function(any_session, parsing.decimal_number, expected) == list(
        expected.values()
    )


def test_whole_number_rejects_overflow_and_invalid_input(any_session):
    expected = {"+7": 7, "-0": 0, "000000000000007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys([*INVALID_NUMBERS, "2147483648", "7.0", " 7"])
    assert apply_column_function(any_session, parsing.whole_number, expected) == list(
        expected.values()
    )


def test_calendar_date_returns_null_for_invalid_dates(any_session):
    valid = [(2024, 2, 29), (1, 1, 1), (1582, 10, 10), (9999, 12, 31)]
    invalid = [
        (2023, 2, 29),
        (2024, 0, 1),
        (2024, 13, 1),
        (0, 1, 1),
        (10000, 1, 1),
        (2024, 1, None),
    ]
    df = local_table(any_session, valid + invalid, "y int, m int, d int")
    dates = [
        date for (date,) in df.select(parsing.calendar_date("y", "m", "d")).collect()
    ]
    assert dates == [datetime.date(*parts) for parts in valid] + [None] * len(invalid)


def test_cleaning_drops_unlabelled_rows_fills_categories_and_coerces_measures(spark):
    rows = [
        make_incident(1, attacktype1_txt=None),
        make_incident(
            2, attacktype1_txt="", city=None, iyear=None, nkill="2.5", nwound="-9"
        ),
        make_incident(3, city="", nkill=None, nwound="4"),
    ]
    cleaned_df = cleaning.clean_incidents(make_df(spark, rows))
    assert sorted_rows(
        cleaned_df.select("incident_id", "city", "iyear", "total_casualties")
    ) == [
        (2, "Unknown", None, 2.5),
        (3, "", 2024, 4.0),
    ]


def test_project_selects_renames_and_limits(spark):
    df = make_df(spark, [make_incident(incident_id) for incident_id in range(5)])
    preview = cleaning.project(df, ["incident_id", "city"], {"city": "town"}, limit=3)
    assert (preview.columns, preview.count()) == (["incident_id", "town"], 3)


def test_validation_lists_all_errors_in_form_field_order(any_session):
    incomplete_request = {
        k: v
        for k, v in make_request().items()
        if k not in ("natlty1_txt", "weaptype1_txt")
    }
    records = [
        make_request(iyear=1970, nkill=" +7 ", nwound="-7", city=" "),
        make_request(nkill="1.5", city="", iyear="x"),
        make_request(iday=" ", nwoundte=2**31),
        incomplete_request,
    ]
    validated_df = validate_records(from_records(any_session, records))
    assert sorted_rows(
        validated_df.select("request_id", "valid", "n_errors", "errors")
    ) == [
        (0, True, 0, ""),
        (1, False, 3, "iyear:not_integer,city:missing,nkill:not_integer"),
        (2, False, 2, "iday:not_integer,nwoundte:not_integer"),
        (3, False, 2, "natlty1_txt:missing,weaptype1_txt:missing"),
    ]


def test_split_ratio_holds_overall_and_per_attack_type_and_year(spark, medium_data):
    labelled_df = preparation.drop_unlabeled(spark, medium_data)
    split_df = preparation.train_test_split(spark, medium_data)
    assert sorted_rows(split_df.select("incident_id")) == sorted_rows(
        labelled_df.select("incident_id")
    )
    counts = F.count("*"), F.expr("count_if(split = 'train')")
    for keys in ([], ["attacktype1_txt"], ["iyear"]):
        groups = labelled_df.join(split_df, "incident_id").groupBy(keys).agg(*counts)
        for *_, n, n_train in groups.collect():
            assert abs(n_train - 0.8 * n) <= 2 * math.sqrt(n) + 1


@pytest.mark.parametrize("key", ["incident_id", "no_id"])
def test_split_depends_on_seed_but_not_partitioning(spark, key):
    df = spark.range(1000).toDF(key)
    shuffled_df = df.orderBy(F.desc(key)).repartition(7)
    assert sorted_rows(with_split(df)) == sorted_rows(with_split(shuffled_df))
    assert sorted_rows(with_split(df)) != sorted_rows(with_split(df, seed=43))
    train, test = train_test_split(df)
    assert sorted_rows(train.union(test)) == sorted_rows(df)


def test_fold_sizes_are_approximately_equal(spark):
    sizes = sorted_rows(
        with_fold(spark.range(9000).toDF("incident_id"), 3).groupBy("fold").count()
    )
    assert sizes == [(fold, pytest.approx(3000, abs=200)) for fold in range(3)]

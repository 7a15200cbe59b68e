"""Tests for lookup, ranking, counting, grid, trend and rule operators, using hand-computed results."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from tests.samples import make_df, make_incident
from tocsin import settings
from tocsin.operators import counting, grids, trends
from tocsin.operators.cleaning import coerce_measures, total_casualties
from tocsin.operators.lookup import lookup
from tocsin.operators.ranking import running_total, top_k_per_group
from tocsin.operators.rules import match_rules
from tocsin.schema import WATCH_RULE_SCHEMA
from tocsin.sources.records import local_table
from tocsin.sources.scratch import checkpoint_with_stats


def keys(session, *values):
    return local_table(session, [(value,) for value in values], "key string")


def test_lookup_does_not_drop_or_duplicate_rows(any_session):
    values = ["hot"] * 40 + ["unlisted"] * 30 + [None] * 20 + ["cold"]
    lookup_df = local_table(
        any_session, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, v int"
    )
    joined_df = lookup(keys(any_session, *values).repartition(6), lookup_df, ["key"])
    assert sorted_rows(joined_df.groupBy("key", "v").count()) == [
        (None, None, 20),
        ("cold", 2, 1),
        ("hot", 1, 40),
        ("unlisted", None, 30),
    ]


@pytest.mark.parametrize("hotter_rows", [0, 6500])
def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(
    spark, monkeypatch, hotter_rows
):
    monkeypatch.setattr("tocsin.operators.lookup._LISTED_KEYS", 1)
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set(settings.ROWS_PER_TASK, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hot_df = session.range(0, 6400, 1, 64).selectExpr(
        "IF(id < 0, 'cold', 'hot') AS key"
    )
    hotter_df = session.range(hotter_rows).selectExpr(
        "IF(id < 0, 'cold', 'hotter') AS key"
    )
    joined_df = lookup(hot_df.union(hotter_df), keys(session, "hot"), ["key"], "inner")
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        <= 2000
    )


def test_running_total_handles_skewed_groups(any_session):
    rng = random.Random(0)
    groups = ["hot", "hot", "hot", "b", None]
    rows = [(rng.choice(groups), i, rng.randrange(9)) for i in range(60)]
    df = checkpoint_with_stats(
        local_table(any_session, rows, "g string, at int, w long")
    )
    totals_df = running_total(df, [F.desc("at")], F.col("w"), by=["g"])
    assert sorted_rows(totals_df.select("at", "n_before")) == [
        (i, sum(w for g, j, w in rows if g == group and j > i)) for group, i, _ in rows
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(3002).selectExpr("id", "id div 1500 AS g")
    top_k_df = top_k_per_group(df, ["g"], ["id"], k)
    assert sorted_rows(top_k_df) == [
        (n, n // 1500, n % 1500 + 1) for n in range(3002) if n % 1500 < k
    ]


def test_most_frequent_breaks_ties_by_code_point_with_nulls_last(spark):
    df = keys(spark, *[None, "\U0001f525", "ﬁ"] * 2, "b", "B")
    assert sorted_rows(counting.most_frequent(df, "key", 4)) == [
        (1, "ﬁ", 2),
        (2, "\U0001f525", 2),
        (3, None, 2),
        (4, "B", 1),
    ]


def test_percentages_round_half_up(any_session):
    percentages_df = counting.value_percentages(
        keys(any_session, *"a" * 23, *"b" * 1977), "key"
    )
    assert [tuple(row) for row in percentages_df.collect()] == [
        ("b", 1977, 98.9, 1),
        ("a", 23, 1.2, 2),
    ]


def test_pre_aggregation_preserves_counts_and_sums(spark):
    rows = [("a", 1, 2), ("a", 1, 3), ("a", None, 4), (None, None, 5), (None, 1, 6)]
    df = local_table(spark, rows, "g string, h int, v long")
    by_g_df, by_g_h_df = counting.pre_aggregate(df, [["g"], ["g", "h"]], summed=["v"])
    assert sorted_rows(counting.count_and_sum_by(by_g_df, ["g"], ["v"])) == [
        (None, 2, 11),
        ("a", 3, 9),
    ]
    assert sorted_rows(counting.count_by(by_g_h_df, "h")) == [(None, 2), (1, 3)]


@pytest.fixture
def pair_counts(spark):
    counts = [
        ("a", "p", 1),
        ("b", "P", 2),
        ("b", "", 3),
        (None, "r", 4),
        ("c", None, 5),
    ]
    return local_table(spark, counts, "row string, col string, n long")


@pytest.mark.parametrize("max_columns", [1000, 2])
@pytest.mark.parametrize("empty", [0, None])
def test_full_grid_has_no_column_limit(pair_counts, monkeypatch, max_columns, empty):
    monkeypatch.setattr(grids, "LISTED_COLUMNS", max_columns)
    cell_counts = {("a", "p"): 1, ("b", "P"): 2, ("b", ""): 3}
    assert sorted_rows(grids.full_grid(pair_counts, "row", "col", empty=empty)) == [
        (*cell, cell_counts.get(cell, empty))
        for cell in itertools.product("ab", ["", "P", "p"])
    ]


def test_wide_grid_sanitises_column_names_for_parquet(spark, pair_counts, tmp_path):
    grids.wide_grid(pair_counts, "row", "col", empty=0).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert wide_df.columns == ["row", "(empty)", "P", "p (2)"]
    assert sorted_rows(wide_df) == [("a", 0, 0, 1), ("b", 3, 2, 0)]
    assert sorted_rows(grids.wide_grid(pair_counts, "row", "col"))[0] == (
        "a",
        None,
        None,
        1,
    )


def test_wide_grid_is_limited_only_by_pivot_max_values(spark):
    session = spark.newSession()
    counts_df = session.range(1001).selectExpr(
        "'a' AS row", "string(id + 1000) AS col", "id AS n"
    )
    assert grids.wide_grid(counts_df, "row", "col").collect() == [("a", *range(1001))]
    session.conf.set("spark.sql.pivotMaxValues", "1000")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        grids.wide_grid(counts_df, "row", "col")


def test_yearly_trend_counts_missing_years_as_zero(spark):
    rows = (
        [("up", 2001)]
        + [("up", 2002)] * 2
        + [("flat", 2000), ("flat", 2002), (None, 1990)]
    )
    df = local_table(spark, rows, "g string, y int")
    assert sorted_rows(trends.yearly_trend(df, "g", "y")) == [
        ("flat", 2, 0.0, 2000, 1),
        ("up", 3, 1.0, 2002, 2),
    ]
    assert trends.yearly_trend(df.filter("y = 2001"), "g", "y").first().slope is None


def test_weekly_surges_require_full_baseline_window_and_count_above_threshold(spark):
    def week_start(offset):
        return datetime.date(2024, 1, 1) + datetime.timedelta(weeks=offset)

    counts = {
        ("a", 0): 2,
        ("a", 1): 50,
        ("a", 2): 52,
        ("a", 4): 53,
        ("b", 2): 3,
        ("c", 9): 2,
    }
    rows = [(group, week_start(offset), n) for (group, offset), n in counts.items()]
    df = local_table(spark, rows, "g string, week_start date, n long")
    assert sorted_rows(
        trends.weekly_surges(df, "g", min_count=3, factor=2, weeks=2)
    ) == [
        ("a", week_start(4), 53, 26.0),
        ("b", week_start(2), 3, 0.0),
    ]


def test_match_rules_distinguishes_null_empty_string_and_wildcard(any_session):
    rules = [
        {"rule_id": 1},
        {"rule_id": 2, "region_txt": ""},
        {"rule_id": 3, "region_txt": "Unknown"},
        {"rule_id": 4, "country_txt": "a", "min_casualties": 5.0},
        {"rule_id": 5, "country_txt": "a", "min_casualties": 5.0},
    ]
    rows = [
        make_incident(1, region_txt=None, nkill="4.5"),
        make_incident(2, region_txt="", nwound="5"),
    ]
    incidents_df = total_casualties(coerce_measures(make_df(any_session, rows)))
    matches_df = match_rules(
        incidents_df, make_df(any_session, rules, WATCH_RULE_SCHEMA)
    )
    expected = [(1, 1), (2, 1), (2, 2), (2, 4), (2, 5)]
    assert sorted_rows(matches_df.select("incident_id", "rule_id")) == expected

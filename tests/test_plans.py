"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.comparison import assert_same_rows
from tocsin import settings
from tocsin.model.vocabulary import encode_with_unseen, fit_vocabulary
from tocsin.plans.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture
def plan_of(small_data, capsys):
    def explain(session, name, mode="simple"):
        QUERIES[name](session, small_data).explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_partial_aggregation(spark, plan_of):
    plan = plan_of(spark, "top_attack_types_by_casualties", "formatted")
    assert (
        "ReadSchema: struct<attacktype1_txt:string,nkill:string,nwound:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(attacktype1_txt)]" in plan
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["correct_predictions", "predict_records"])
def test_scoring_avoids_shuffles_and_python_udfs(spark, plan_of, name):
    plan = plan_of(spark, name)
    assert plan.count("BroadcastHashJoin") == 7
    assert not re.search(r"\bExchange|Python|Arrow|Cartesian|NestedLoop", plan)


def test_vocabularies_above_broadcast_threshold_use_salted_joins(cramped, plan_of):
    assert (
        len(
            re.findall(
                r"SortMergeJoin \[.*_salt", plan_of(cramped, "assemble_features")
            )
        )
        == 7
    )


def test_large_vocabulary_join_shuffles_only_rows_with_rare_values(spark, capsys):
    session = spark.newSession()
    df = session.range(3000).selectExpr("string(IF(id < 2000, id % 5, id)) AS city")
    vocabulary = fit_vocabulary(df, ["city"])
    expected = encode_with_unseen(df, vocabulary, ["city"]).toArrow()
    session.conf.set(settings.BROADCAST_BYTES, "1000")
    encoded_df = encode_with_unseen(df, vocabulary, ["city"])
    encoded_df.explain()
    frequent_plan, rare_plan = re.split(r"\n   \+- ", capsys.readouterr().out)
    assert (
        "BroadcastHashJoin" in frequent_plan
        and "Exchange hashpartitioning" not in frequent_plan
    )
    assert re.search(
        r"Exchange hashpartitioning.*Filter isnull\(_city_code", rare_plan, re.DOTALL
    )
    assert_same_rows(encoded_df, expected)


@pytest.mark.parametrize(
    "name, key", [("count_by_year", "iyear"), ("count_by_month", "imonth")]
)
def test_counts_are_sorted_by_ascending_period(spark, small_data, name, key):
    keys = [
        row[key]
        for row in QUERIES[name](spark, small_data).collect()
        if row[key] is not None
    ]
    assert len(keys) > 10 and keys == sorted(keys)


@pytest.mark.parametrize("name", ["top_cities_per_country", "confident_mistakes"])
def test_ranking_uses_partial_window_group_limit(spark, plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(spark, name))


@pytest.mark.parametrize(
    "name", ["country_attack_crosstab", "casualty_density_by_weapon"]
)
def test_grids_are_built_without_cross_joins(spark, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(spark, name))


@pytest.mark.parametrize(
    "name",
    [
        "predict_records",
        "correct_predictions",
        "confidence_calibration",
        "class_probabilities",
        "class_roc_auc",
        "feature_ablation",
        "explain_predictions",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(session, name, "codegen"))
    assert sizes and all(0 < int(size) < 8000 for size in sizes)

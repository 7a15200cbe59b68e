"""Compare every query that has a SQL equivalent with DuckDB on real, edge-case and empty tables.
The plans used for large inputs are also checked on the edge-case tables.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tocsin.plans import (
    features_sql,
    preparation_sql,
    reports_sql,
    scoring_sql,
    streams_sql,
)
from tocsin.plans.catalog import named_queries

QUERIES = named_queries()
STATEMENTS = {
    name.lower(): statement
    for module in (preparation_sql, features_sql, reports_sql, scoring_sql, streams_sql)
    for name, statement in inspect.getmembers(module)
    if name.isupper() and name.lower() in QUERIES
}
# These queries choose a plan by input size. One scoring query covers all that share its encoding.
SIZE_DEPENDENT = (
    "infer_csv_schema",
    "fit_vocabulary",
    "scale_features",
    "attack_type_share",
    "casualties_by_region",
    "casualty_box_by_attack_type",
    "casualty_outliers",
    "casualty_density_by_weapon",
    "casualty_rank_correlation",
    "top_cities_per_country",
    "attack_mix_by_year",
    "predict_records",
    "stream_accuracy_monitor",
    "stream_request_health",
    "stream_rule_alerts",
    "stream_casualty_alerts",
)
CASES = [
    *(
        (name, "spark", dataset)
        for dataset in ("small_data", "odd_data")
        for name in STATEMENTS
    ),
    *((name, "spark", "empty_data") for name in STATEMENTS),
    *((name, "cramped", "odd_data") for name in SIZE_DEPENDENT),
]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Cases run concurrently as each leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:

        def submit_query(name, session_fixture, dataset):
            args = request.getfixturevalue(session_fixture), request.getfixturevalue(
                dataset
            )
            return pool.submit(lambda: QUERIES[name](*args).toArrow())

        cases = [item.callspec.params["case"] for item in items]
        yield {case: submit_query(*case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql(case, results, request):
    name, _, dataset = case
    expected = run_sql(request.getfixturevalue(dataset), STATEMENTS[name])
    assert_same_rows(results[case].result(), expected)

"""Check box plot statistics, densities, histograms, correlations and sketches against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows
from tocsin.operators import sketches
from tocsin.operators.boxes import box_stats, find_outliers
from tocsin.operators.cleaning import clean_incidents
from tocsin.operators.correlation import (
    correlation_matrix,
    matrix_from_moments,
    compute_pairwise_moments,
    rank_correlation_matrix,
)
from tocsin.operators.distributions import kernel_density, histogram
from tocsin.plans import reports
from tocsin.schema import CATEGORIES
from tocsin.sources.records import local_table
from tocsin.sources.tables import read_table

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
quarters = st.integers(-40, 400).map(lambda n: n / 4)


def make_grouped_df(session, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return local_table(session, rows, "key string, v double")


def test_box_stats_and_outliers_for_small_groups(any_session):
    groups = {
        "plain": [1, 2, 3, 4, 100],
        "clamped": [0, 0, 0, 100],
        "lone": [7, None],
        None: [1],
    }
    df = make_grouped_df(any_session, groups | {"void": [None]})
    assert sorted_rows(box_stats(df, "key", "v")) == [
        ("clamped", 4, 0, 0, 25, 0, 25, 1),
        ("lone", 1, 7, 7, 7, 7, 7, 0),
        ("plain", 5, 2, 3, 4, 1, 4, 1),
    ]
    assert sorted_rows(find_outliers(df, "key", "v")) == [
        ("clamped", 100, -37.5, 62.5),
        ("plain", 100, -1, 7),
    ]


@few_examples
@given(
    st.dictionaries(
        st.sampled_from("abcdefgh"), st.lists(quarters, min_size=1), min_size=4
    )
)
def test_quartiles_match_numpy(spark, groups):
    for stats in box_stats(make_grouped_df(spark, groups), "key", "v").collect():
        assert [stats.q1, stats.median, stats.q3] == list(
            np.percentile(groups[stats.key], [25, 50, 75])
        )


def test_kernel_density_equals_mean_of_gaussian_kernels(any_session):
    values = np.array([0, 0, 0, 1, 2.5, 9])
    groups = {"curve": values.tolist(), "lone": [1], "constant": [0.1] * 7}
    keys, indices, xs, densities = zip(
        *sorted_rows(kernel_density(make_grouped_df(any_session, groups), "key", "v"))
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert (set(keys), indices) == ({"curve"}, tuple(range(100)))
    assert xs == pytest.approx(grid)
    assert densities == pytest.approx(kernels.mean(axis=1))


@pytest.mark.parametrize(
    "values",
    [
        [0.0, 1.0],
        [0.5],
        [],
        np.linspace(0.1, 0.7, 31).tolist(),
        [n / 30 for n in range(31)],
    ],
)
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    bins_df = histogram(make_grouped_df(spark, {"a": [*values, None]}), "v", 30)
    _, lower_edges, upper_edges, counts = zip(*bins_df.collect())
    expected_counts, expected_edges = np.histogram(values, 30)
    assert list(counts) == expected_counts.tolist()
    assert [*lower_edges, upper_edges[-1]] == expected_edges.tolist()
    assert lower_edges[1:] == upper_edges[:-1]


@pytest.mark.parametrize(
    "matrix, method",
    [(correlation_matrix, "pearson"), (rank_correlation_matrix, "spearman")],
)
def test_pairwise_correlations_match_pandas(any_session, matrix, method):
    columns = {
        "gaps": [1, 2, 3, None, 5, 5, None],
        "skewed": [2, 4, 6, 100, None, -1, 4],
        "shifted": [1e9 + n for n in (0, 1, 1, 0, 2, 0, 1)],
        "constant": [0.1] * 7,
        "lone": [None] * 6 + [1],
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = local_table(any_session, zip(*columns.values()), schema).repartition(3)
    corr_pdf = matrix(df, list(columns)).toPandas().set_index(["col_a", "col_b"])
    reference_pdf = pd.DataFrame(columns, dtype=float)
    assert len(corr_pdf) == 25
    for (a, b), cell in corr_pdf.iterrows():
        assert cell["n"] == len(reference_pdf[[a, b]].dropna())
        assert cell["corr"] == pytest.approx(
            reference_pdf.corr(method)[a][b], abs=1e-6, nan_ok=True
        )


@pytest.mark.parametrize("streamed", [False, True])
def test_correlations_are_numerically_stable_at_extreme_magnitudes(spark, streamed):
    reference_pdf = pd.DataFrame(
        {"spike": [1, 0, 0], "usual": [0, 5, 6], "tiny": [0, 1, 3], "huge": [1, 1, -1]}
    )
    rows = [(1e200, 0, 0, 1.7e308), (0, 5, 1e-250, 1.7e308), (1, 6, 3e-250, -1.7e308)]
    df = local_table(spark, rows, ", ".join(f"{name} double" for name in reference_pdf))
    if streamed:
        corr_df = matrix_from_moments(
            compute_pairwise_moments(df, list(reference_pdf)), list(reference_pdf)
        )
    else:
        corr_df = correlation_matrix(df, list(reference_pdf))
    for a, b, _, corr in corr_df.collect():
        assert corr == pytest.approx(reference_pdf.corr()[a][b]), (a, b)


def assert_within_rank_error(estimate, values, probability):
    assert estimate in values
    assert (values < estimate).mean() <= probability + 0.01
    assert (values <= estimate).mean() >= probability - 0.01


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clean_pdf = clean_incidents(read_table(spark, data_dir, "incidents")).toPandas()
    groups = clean_pdf.groupby(["country_txt", "attacktype1_txt"]).total_casualties
    estimates = reports.approx_casualty_quartiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for country, attack_type, n, *quantiles in estimates:
        values = groups.get_group((country, attack_type)).to_numpy()
        assert (n, quantiles) == (len(values), sorted(quantiles))
        for estimate, probability in zip(quantiles, (0.25, 0.5, 0.75, 0.95)):
            assert_within_rank_error(estimate, values, probability)


def test_approx_quantiles_are_accurate_across_many_partitions(spark):
    df = spark.range(0, 300_000, 1, 40).selectExpr(
        "'hot' AS key", "double(id * id) AS v"
    )
    row = sketches.approx_quantiles(
        df, ["key"], "v", {"low": 0.25, "high": 0.95}
    ).first()
    values = np.arange(300_000.0) ** 2
    assert_within_rank_error(row.low, values, 0.25)
    assert_within_rank_error(row.high, values, 0.95)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approx_vocabulary_sizes_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clean_pdf = clean_incidents(
        read_table(spark, data_dir, "training_incidents")
    ).toPandas()
    years = clean_pdf.iyear.fillna(0)
    estimates = reports.approx_vocabulary_sizes(spark, data_dir).collect()
    assert len(estimates) == len(CATEGORIES) * years.nunique()
    for feature, year, n_rows, n_values, n_values_to_date in estimates:
        assert n_rows == (years == year).sum()
        assert n_values == pytest.approx(
            clean_pdf[feature][years == year].nunique(), rel=0.05
        )
        assert n_values_to_date == pytest.approx(
            clean_pdf[feature][years <= year].nunique(), rel=0.05
        )


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN 'on the line'
        WHEN id % 300 IN (5, 7) THEN 'below it' ELSE string(id) END"""
    df = spark.range(0, 90_000, 1, 9).selectExpr(f"{key_expr} AS key")
    assert sorted_rows(sketches.frequent_values(df, ["key"], 0.01)) == [
        ("hot", 30_000, 90_000),
        ("on the line", 900, 90_000),
    ]

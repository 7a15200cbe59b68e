"""DuckDB reference queries for :mod:`tocsin.plans.reports`."""

from tocsin.plans.common_sql import CLEAN_CTE, RECENT_CTE, RAW_CTE, SCORED_CTES
from tocsin.schema import MEASURES, TARGET


def _top_ten_sql(table: str, key: str, agg_expr: str, name: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {agg_expr} DESC, {key} NULLS LAST)::INT AS rank, {key},
    {agg_expr} AS {name}
FROM {table} GROUP BY {key} QUALIFY rank <= 10"""


def _pivot_sql(table: str, row_key: str, empty: str) -> str:
    return f"""
counts AS (
    SELECT {row_key}, {TARGET}, count(*) AS n FROM {table}
    WHERE {row_key} IS NOT NULL AND {TARGET} IS NOT NULL GROUP BY ALL)
SELECT {row_key}, {TARGET}, coalesce(n, {empty}) AS n
FROM (
    SELECT {row_key}, unnest((SELECT list(DISTINCT {TARGET}) FROM counts)) AS {TARGET}
    FROM (SELECT DISTINCT {row_key} FROM counts))
LEFT JOIN counts USING ({row_key}, {TARGET})"""


def with_fences_sql(table: str, key: str, value_col: str) -> str:
    """Build a subquery that adds the value as ``v``, with its group's quartiles and Tukey fences.

    Rows with a null key or value are dropped.
    """
    return f"""(
    SELECT *, {value_col} AS v, q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
    FROM {table} JOIN (
        SELECT {key}, quantile_cont({value_col}, 0.25) AS q1, quantile_cont({value_col}, 0.5) AS median,
            quantile_cont({value_col}, 0.75) AS q3
        FROM {table} GROUP BY ALL) USING ({key})
    WHERE {value_col} IS NOT NULL)"""


def _box_stats_sql(table: str, key: str, value_col: str) -> str:
    return f"""
SELECT {key}, count(*) AS n, q1, median, q3,
    least(min(v) FILTER (v >= fence_lo), q1) AS whisker_lo,
    greatest(max(v) FILTER (v <= fence_hi), q3) AS whisker_hi,
    count(*) FILTER (v < fence_lo OR v > fence_hi) AS n_outliers
FROM {with_fences_sql(table, key, value_col)} GROUP BY {key}, q1, median, q3"""


def _outliers_sql(table: str, value_col: str) -> str:
    return f"""
SELECT incident_id, {TARGET}, {value_col}, fence_lo, fence_hi
FROM {with_fences_sql(table, TARGET, value_col)} WHERE v < fence_lo OR v > fence_hi"""


def _correlations_sql(value_template: str) -> str:
    pair_queries = (
        f"""
SELECT '{col_a}' AS col_a, '{col_b}' AS col_b, count(*) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM (
    SELECT {value_template.replace("@", col_a)} AS x, {value_template.replace("@", col_b)} AS y
    FROM raw WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL)"""
        for col_a in MEASURES
        for col_b in MEASURES
    )
    return f"WITH {RAW_CTE} " + " UNION ALL ".join(pair_queries)


def _control_totals_sql(**reports: tuple[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS report, count(*) AS n_rows,
            coalesce(sum({column}), 0)::DOUBLE AS total FROM ({query})"""
        for name, (query, column) in reports.items()
    )


COUNT_BY_YEAR = f"""
WITH {CLEAN_CTE} SELECT iyear, count(*) AS n FROM clean WHERE iyear IS NOT NULL GROUP BY 1 ORDER BY 1"""

COUNT_BY_MONTH = f"""
WITH {CLEAN_CTE}
SELECT imonth, count(*) AS n FROM clean WHERE imonth IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_COUNTRIES = (
    f"WITH {CLEAN_CTE} {_top_ten_sql('clean', 'country_txt', 'count(*)', 'n')}"
)

TOP_WEAPONS = (
    f"WITH {CLEAN_CTE} {_top_ten_sql('clean', 'weaptype1_txt', 'count(*)', 'n')}"
)

ATTACK_TYPE_SHARE = f"""
WITH {CLEAN_CTE}
SELECT {TARGET}, count(*) AS n, floor(1000 * n / sum(n) OVER () + 0.5) / 10 AS percent,
    row_number() OVER (ORDER BY n DESC, {TARGET})::INT AS rank
FROM clean GROUP BY 1"""

TOP_ATTACK_TYPES_BY_CASUALTIES = f"""
WITH {CLEAN_CTE} {_top_ten_sql("clean", TARGET, "sum(clean.total_casualties)", "total_casualties")}"""

CASUALTIES_BY_REGION = f"""
WITH {CLEAN_CTE}
SELECT *, row_number() OVER (ORDER BY nkill DESC, region_txt)::INT AS rank
FROM (SELECT region_txt, sum(nkill) AS nkill, sum(nwound) AS nwound FROM clean GROUP BY 1)"""

COUNTRY_ATTACK_CROSSTAB = f"WITH {CLEAN_CTE}, {_pivot_sql('clean', 'country_txt', '0')}"

CASUALTY_BOX_BY_ATTACK_TYPE = (
    f"WITH {CLEAN_CTE} {_box_stats_sql('clean', TARGET, 'total_casualties')}"
)

CASUALTY_BOX_BY_WEAPON = (
    f"WITH {CLEAN_CTE} {_box_stats_sql('clean', 'weaptype1_txt', 'total_casualties')}"
)

CASUALTY_OUTLIERS = f"WITH {CLEAN_CTE} {_outliers_sql('clean', 'total_casualties')}"

CASUALTY_DENSITY_BY_WEAPON = f"""
WITH {CLEAN_CTE},
spreads AS (
    SELECT weaptype1_txt, count(*) AS n, min(total_casualties) AS lo, max(total_casualties) AS hi,
        stddev_samp(total_casualties) * pow(n, -0.2) AS h
    FROM clean GROUP BY 1 HAVING lo < hi),
points AS (
    SELECT *, lo - 2 * h + grid_idx * (hi - lo + 4 * h) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS grid_idx FROM spreads)),
curves AS (
    SELECT weaptype1_txt, grid_idx, x,
        sum(exp(-pow((x - total_casualties) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS density
    FROM points JOIN clean USING (weaptype1_txt) GROUP BY ALL)
SELECT * REPLACE (IF(density < 1e-100, 0, density) AS density) FROM curves"""

PUBLISH_TRAINING_REPORTS = _control_totals_sql(
    count_by_year=(COUNT_BY_YEAR, "n"),
    count_by_month=(COUNT_BY_MONTH, "n"),
    top_countries=(TOP_COUNTRIES, "n"),
    top_weapons=(TOP_WEAPONS, "n"),
    attack_type_share=(ATTACK_TYPE_SHARE, "n"),
    country_attack_crosstab=(COUNTRY_ATTACK_CROSSTAB, "n"),
    top_attack_types_by_casualties=(TOP_ATTACK_TYPES_BY_CASUALTIES, "total_casualties"),
    casualties_by_region=(CASUALTIES_BY_REGION, "nkill"),
    casualty_box_by_attack_type=(CASUALTY_BOX_BY_ATTACK_TYPE, "n_outliers"),
    casualty_density_by_weapon=(CASUALTY_DENSITY_BY_WEAPON, "density"),
)

TOP_ATTACK_TYPES = _top_ten_sql("incidents", TARGET, "count(*)", "n")

REGION_ATTACK_PIVOT = f"WITH {_pivot_sql('incidents', 'region_txt', 'NULL')}"

CASUALTY_CORRELATION = _correlations_sql("@")

CASUALTY_RANK_CORRELATION = _correlations_sql(
    "rank() OVER (ORDER BY @) + (count(*) OVER (PARTITION BY @) - 1) / 2"
)

DEATHS_BOX_BY_ATTACK_TYPE = f"WITH {RAW_CTE} {_box_stats_sql('raw', TARGET, 'nkill')}"

WOUNDS_BOX_BY_ATTACK_TYPE = f"WITH {RAW_CTE} {_box_stats_sql('raw', TARGET, 'nwound')}"

DEATHS_OUTLIERS = f"WITH {RAW_CTE} {_outliers_sql('raw', 'nkill')}"

WOUNDS_OUTLIERS = f"WITH {RAW_CTE} {_outliers_sql('raw', 'nwound')}"

PROBABILITY_HISTOGRAM = f"""
WITH {SCORED_CTES},
chances AS (SELECT IF(odds[2] * confidence < 1e-100, 0, odds[2] * confidence) AS p FROM scored),
span AS (
    SELECT IF(min(p) = max(p), 0.5, 0) AS margin,
        coalesce(min(p) - margin, 0) AS a, coalesce(max(p) + margin, 1) AS b
    FROM chances),
bins AS (
    SELECT bin, a + bin * (b - a) / 30 AS lo, a + (bin + 1) * (b - a) / 30 AS hi
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM span))
SELECT bin, lo, hi, count(p) AS n
FROM bins LEFT JOIN chances ON p >= lo AND (p < hi OR bin = 29) GROUP BY ALL"""

PUBLISH_DATASET_REPORTS = _control_totals_sql(
    top_attack_types=(TOP_ATTACK_TYPES, "n"),
    region_attack_pivot=(REGION_ATTACK_PIVOT, "n"),
    casualty_correlation=(CASUALTY_CORRELATION, "corr"),
    deaths_box_by_attack_type=(DEATHS_BOX_BY_ATTACK_TYPE, "n_outliers"),
    wounds_box_by_attack_type=(WOUNDS_BOX_BY_ATTACK_TYPE, "n_outliers"),
    probability_histogram=(PROBABILITY_HISTOGRAM, "n"),
)

CASUALTY_ROLLUP_BY_PLACE = f"""
WITH {RECENT_CTE}
SELECT list_count([region_txt, country_txt, provstate, city])::INT AS depth,
    region_txt, country_txt, provstate, city,
    count(*) AS n, sum(nkill) AS nkill, sum(nwound) AS nwound
FROM recent GROUP BY ROLLUP (region_txt, country_txt, provstate, city) HAVING n > 0"""

TOP_CITIES_PER_COUNTRY = f"""
WITH {RECENT_CTE}
SELECT country_txt, row_number() OVER (PARTITION BY country_txt ORDER BY n DESC, city)::INT AS rank,
    city, n, n / sum(n) OVER (PARTITION BY country_txt) AS share
FROM (SELECT country_txt, city, count(*) AS n FROM recent GROUP BY ALL) QUALIFY rank <= 10"""

ATTACK_MIX_BY_YEAR = f"""
WITH mix AS (
    SELECT region_txt, iyear, {TARGET}, count(*) AS n,
        n / sum(n) OVER (PARTITION BY region_txt, iyear) AS share
    FROM incidents WHERE region_txt IS NOT NULL AND iyear IS NOT NULL AND {TARGET} IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT m.*, sum(IF(p.{TARGET} = m.{TARGET}, p.share, 0 * p.share)) AS previous_share
FROM mix m LEFT JOIN mix p ON p.region_txt = m.region_txt AND p.iyear = m.iyear::BIGINT - 1
GROUP BY ALL"""

COUNTRY_TRENDS = """
WITH counts AS (
    SELECT country_txt, iyear, count(*) AS k FROM incidents
    WHERE country_txt IS NOT NULL AND iyear IS NOT NULL GROUP BY ALL),
series AS (
    SELECT country_txt, iyear, coalesce(k, 0) AS k
    FROM (
        SELECT country_txt, unnest((SELECT list(DISTINCT iyear) FROM counts)) AS iyear
        FROM (SELECT DISTINCT country_txt FROM counts))
    LEFT JOIN counts USING (country_txt, iyear))
SELECT country_txt, sum(k)::BIGINT AS n,
    CASE WHEN count(*) > 1 THEN round(regr_slope(k, iyear), 6) + 0 END AS slope,
    first(iyear ORDER BY k DESC, iyear) AS peak_year, max(k) AS peak_n
FROM series GROUP BY 1"""

APPROX_FREQUENT_CITIES = f"""
WITH {RECENT_CTE}
SELECT country_txt, city, count(*) AS n, (sum(n) OVER ())::BIGINT AS n_total
FROM recent GROUP BY 1, 2 QUALIFY 500 * n >= n_total"""

"""DuckDB reference queries for :mod:`tocsin.plans.features`."""

from tocsin.plans.common_sql import (
    CLEAN_CTE,
    RECENT_CTE,
    assemble_features_sql,
    expand_template,
)
from tocsin.schema import CATEGORIES, DATE_FIELDS, FEATURES, MEASURES, TARGET

_NUMBERS = DATE_FIELDS + MEASURES
_LABEL_COUNTS = "SELECT '@' AS feature, @ AS label, count(*) AS n FROM {} GROUP BY @"

_VOCABULARY = f"""{CLEAN_CTE},
vocabulary AS (
    SELECT feature, label,
        (row_number() OVER (PARTITION BY feature ORDER BY n DESC, label) - 1)::INT AS code, n
    FROM ({expand_template(_LABEL_COUNTS.format("clean"), (*CATEGORIES, TARGET), " UNION ALL ")}))"""

_MATRIX = f"""{_VOCABULARY},
matrix AS (
    SELECT a.*, v.code AS label
    FROM ({assemble_features_sql("clean", "vocabulary")}) a
    JOIN vocabulary v ON v.feature = '{TARGET}' AND v.label = a.{TARGET})"""

FIT_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

ENCODE_CATEGORIES = f"""
WITH {_MATRIX} SELECT incident_id, {expand_template("x_@::INT AS @_index", CATEGORIES)}, label FROM matrix"""

_IS_UNSEEN = "(@ NOT IN (SELECT label FROM vocabulary WHERE feature = '@'))::INT"
ENCODE_WITH_UNSEEN = f"""
WITH {_VOCABULARY}, {RECENT_CTE}
SELECT incident_id, {expand_template("x_@::INT AS @_index", CATEGORIES)},
    {expand_template(_IS_UNSEEN, CATEGORIES, " + ")} AS n_unseen
FROM ({assemble_features_sql("recent", "vocabulary")})"""

ASSEMBLE_FEATURES = f"""
WITH {RECENT_CTE}
SELECT incident_id, {expand_template("x_@ AS @", _NUMBERS)}, {expand_template("x_@ AS @_index", CATEGORIES)}
FROM ({assemble_features_sql("recent", "model_labels")})"""

FIT_SCALER = f"""
WITH {_MATRIX}
SELECT unnest(range(16))::INT AS slot, unnest({list(FEATURES)}) AS feature,
    unnest([{expand_template("avg(x_@)", FEATURES)}]) AS mean,
    unnest([{expand_template("coalesce(stddev_samp(x_@), 0)", FEATURES)}]) AS std_dev
FROM matrix"""

_SCALED = "coalesce(x_@ / nullif(stddev_samp(x_@) OVER (), 0), 0)"
SCALE_FEATURES = f"""
WITH {_MATRIX}
SELECT incident_id, label,
    {expand_template(_SCALED + " AS @", _NUMBERS)}, {expand_template(_SCALED + " AS @_index", CATEGORIES)}
FROM matrix"""

UNSEEN_VALUE_RATES = f"""
WITH {RECENT_CTE},
counts AS ({expand_template(_LABEL_COUNTS.format("recent"), CATEGORIES, " UNION ALL ")}),
unseen AS (FROM counts ANTI JOIN model_labels USING (feature, label))
SELECT feature, (SELECT count(*) FROM incidents) AS n_rows,
    coalesce(sum(n), 0)::BIGINT AS n_unseen,
    n_unseen / (SELECT nullif(count(*), 0) FROM incidents) AS unseen_share,
    count(label) AS n_unseen_values, first(label ORDER BY n DESC, label) AS top_unseen
FROM (SELECT unnest({list(CATEGORIES)}) AS feature) LEFT JOIN unseen USING (feature)
GROUP BY feature"""

VOCABULARY_CHANGES = f"""
WITH {_VOCABULARY}
SELECT feature, label, saved.code::INT AS old_code, fitted.code AS new_code, coalesce(n, 0) AS n,
    CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
        WHEN old_code = new_code THEN 'same' ELSE 'moved' END AS status
FROM model_labels saved FULL JOIN vocabulary fitted USING (feature, label)"""

_DRIFT = """
SELECT '@' AS feature, count(*) FILTER (a > 0) AS n_training_values,
    count(*) FILTER (b > 0) AS n_current_values,
    sum(abs(a / (SELECT nullif(count(*), 0) FROM clean)
        - b / (SELECT nullif(count(*), 0) FROM recent))) / 2 AS distance
FROM (SELECT sum(training) AS a, sum(1 - training) AS b FROM sides GROUP BY @)"""
FEATURE_DRIFT = f"""
WITH {CLEAN_CTE}, {RECENT_CTE},
sides AS (
    SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", DATE_FIELDS)})
    FROM (SELECT *, 1 AS training FROM clean UNION ALL BY NAME SELECT *, 0 AS training FROM recent))
{expand_template(_DRIFT, FEATURES, " UNION ALL ")}"""

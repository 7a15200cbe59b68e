"""DuckDB reference queries for :mod:`tocsin.plans.preparation`."""

from tocsin.plans.common_sql import (
    CLEAN_CTE,
    DECIMAL_PATTERN,
    LABELLED,
    UNSIGNED_DECIMAL_PATTERN,
    SPLIT_LINES_CTE,
    VALIDATED_CTE,
    expand_template,
)
from tocsin.schema import (
    CATEGORIES,
    DATE_FIELDS,
    FEATURES,
    INCIDENT_SCHEMA,
    MEASURES,
    TARGET,
)

DROP_UNLABELED = f"SELECT * FROM {LABELLED}"

_TEXT = (*CATEGORIES, "summary", *MEASURES)
FILL_UNKNOWN = f"""
SELECT * REPLACE ({expand_template("coalesce(@, 'Unknown') AS @", _TEXT)}) FROM {LABELLED}"""

COERCE_MEASURES = (
    f"WITH {CLEAN_CTE} SELECT incident_id, {expand_template('@', MEASURES)} FROM clean"
)

TOTAL_CASUALTIES = (
    f"WITH {CLEAN_CTE} SELECT incident_id, nkill, nwound, total_casualties FROM clean"
)

PROJECT = f"SELECT incident_id, {expand_template('@', FEATURES)}, {TARGET} AS actual_label FROM incidents"

CLEAN_INCIDENTS = f"""
WITH {CLEAN_CTE} SELECT * REPLACE (coalesce(summary, 'Unknown') AS summary) FROM clean"""

_AUDIT = "SELECT '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_null"
_ZEROED = f"count(*) FILTER (NOT regexp_full_match(@, '{UNSIGNED_DECIMAL_PATTERN}'))"
CLEANING_AUDIT = f"""
{expand_template(_AUDIT, [TARGET])}, 0::BIGINT AS n_zeroed FROM training_incidents
UNION ALL {expand_template(f"{_AUDIT}, 0 FROM {LABELLED}", DATE_FIELDS + CATEGORIES, " UNION ALL ")}
UNION ALL {expand_template(f"{_AUDIT}, {_ZEROED} FROM {LABELLED}", MEASURES, " UNION ALL ")}"""

VALIDATE_RECORDS = f"""
WITH {VALIDATED_CTE}
SELECT request_id, valid, IF(valid, 0, len(string_split(errors, ',')))::INT AS n_errors, errors
FROM validated"""

INFER_CSV_SCHEMA = f"""
WITH {SPLIT_LINES_CTE},
cells AS (
    SELECT file_id, unnest({INCIDENT_SCHEMA.names}) AS column_name,
        unnest(IF(len(fields) = 19 AND line_text IS DISTINCT FROM header, fields, [])) AS v
    FROM split_lines
    LEFT JOIN (SELECT file_id, line_text AS header FROM incident_lines WHERE line_no = 1)
        USING (file_id)),
kinds AS (SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AS whole FROM cells)
SELECT file_id, column_name,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN count(try_cast(v AS INT)) FILTER (whole) = count(v) THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (whole) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '{DECIMAL_PATTERN}| *NaN *')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(v) AS n_values
FROM kinds GROUP BY ALL"""

"""DuckDB SQL that reproduces the final output of the queries in :mod:`tocsin.plans.streams`."""

from tocsin.plans.common_sql import (
    REQUEST_PREDICTION_CTES,
    CLEAN_CTE,
    RECENT_CTE,
    EVALUATION_CTES,
    VALIDATED_CTE,
    expand_template,
)
from tocsin.plans.reports_sql import (
    CASUALTY_CORRELATION,
    REGION_ATTACK_PIVOT,
    TOP_ATTACK_TYPES,
    with_fences_sql,
)
from tocsin.schema import CATEGORIES, RULE_CONDITIONS, TARGET

_DAY = "CASE WHEN iyear BETWEEN 1 AND 9999 THEN try(make_date(iyear, imonth, iday)) END"

STREAM_PREDICT = f"""
WITH {REQUEST_PREDICTION_CTES} SELECT request_id, received_at, predicted_label, confidence FROM scored"""

STREAM_REPORTS = f"""
SELECT 'top_attack_types' AS report, {TARGET} AS key_a, NULL::VARCHAR AS key_b, n::DOUBLE AS value
FROM ({TOP_ATTACK_TYPES})
UNION ALL SELECT 'region_attack_pivot', region_txt, {TARGET}, n FROM ({REGION_ATTACK_PIVOT})
UNION ALL SELECT 'casualty_correlation', col_a, col_b, corr FROM ({CASUALTY_CORRELATION})"""

STREAM_DAILY_CASUALTIES = f"""
WITH {RECENT_CTE}
SELECT {_DAY} AS incident_date, region_txt,
    count(*) AS n, sum(nkill) AS nkill, sum(nwound) AS nwound
FROM (SELECT DISTINCT * FROM recent) GROUP BY 1, 2"""

STREAM_ACCURACY_MONITOR = f"""
WITH {EVALUATION_CTES}
SELECT date_trunc('week', received_at)::DATE - days_back AS window_start, count(*) AS n,
    count(*) FILTER (correct) AS n_correct, n_correct / n AS accuracy,
    avg(confidence) AS mean_confidence
FROM (SELECT received_at, correct, confidence, unnest([0, 7, 14, 21]) AS days_back FROM graded)
GROUP BY 1"""

_IS_UNSEEN = "@ NOT IN (SELECT label FROM model_labels WHERE feature = '@')"
STREAM_REQUEST_HEALTH = f"""
WITH {VALIDATED_CTE}
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (NOT valid) AS n_invalid,
    count(DISTINCT request_id) FILTER (valid AND unseen) AS n_with_unseen
FROM (SELECT *, {expand_template(_IS_UNSEEN, CATEGORIES, " OR ")} AS unseen FROM validated) GROUP BY 1"""

STREAM_RULE_ALERTS = f"""
WITH {RECENT_CTE}
SELECT rule_id, incident_id, received_at, total_casualties
FROM (SELECT DISTINCT * FROM incidents) i
JOIN (SELECT DISTINCT incident_id, total_casualties FROM recent) USING (incident_id)
JOIN watch_rules r ON {expand_template("(r.@ IS NULL OR r.@ = i.@)", RULE_CONDITIONS, " AND ")}
    AND (min_casualties IS NULL OR total_casualties >= min_casualties)"""

STREAM_CASUALTY_ALERTS = f"""
WITH {CLEAN_CTE}, {RECENT_CTE}
SELECT DISTINCT incident_id, {TARGET}, total_casualties, fence_hi
FROM recent
JOIN (SELECT DISTINCT {TARGET}, fence_hi FROM {with_fences_sql("clean", TARGET, "total_casualties")})
    USING ({TARGET})
WHERE total_casualties > fence_hi"""

STREAM_COUNTRY_SURGES = f"""
WITH weekly AS (
    SELECT country_txt, date_trunc('week', day)::DATE AS week_start, count(*) AS n
    FROM (SELECT DISTINCT incident_id, country_txt, {_DAY} AS day FROM incidents)
    WHERE country_txt IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT w.country_txt, w.week_start, w.n, coalesce(sum(e.n), 0) / 8 AS baseline
FROM weekly w LEFT JOIN weekly e ON e.country_txt = w.country_txt
    AND e.week_start >= w.week_start - 56 AND e.week_start < w.week_start
WHERE w.n >= 3 AND w.week_start >= (SELECT min(week_start) + 56 FROM weekly)
GROUP BY 1, 2, 3 HAVING w.n > 3 * baseline"""

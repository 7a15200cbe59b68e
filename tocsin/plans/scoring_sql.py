"""DuckDB SQL equivalents of the queries in :mod:`tocsin.plans.scoring`."""

from tocsin.plans.common_sql import (
    REQUEST_PREDICTION_CTES,
    EVALUATION_CTES,
    SCORED_CTES,
    expand_template,
    margins_sql,
)
from tocsin.schema import FEATURES, TARGET

_HITS = """count(*) AS n, count(*) FILTER (correct) AS n_correct, avg(correct::INT) AS accuracy"""
_MEANS = f"[{expand_template('avg(x_@)', FEATURES)}]"

SCORE = f"WITH {SCORED_CTES} SELECT incident_id, prediction, top AS margin, confidence FROM scored"

DECODE_PREDICTION = (
    f"WITH {SCORED_CTES} SELECT incident_id, prediction, predicted_label FROM scored"
)

CLASS_PROBABILITY = f"""
WITH {SCORED_CTES}
SELECT incident_id, IF(odds[2] * confidence < 1e-100, 0, odds[2] * confidence) AS probability
FROM scored"""

CLASS_PROBABILITIES = f"""
WITH {SCORED_CTES},
cells AS (
    SELECT incident_id, unnest(range(len(odds)))::INT AS class_index,
        unnest(classes).label AS label, unnest(margins) AS margin, unnest(odds) * confidence AS p
    FROM (SELECT DISTINCT ON (incident_id) * FROM scored))
SELECT * EXCLUDE (p), IF(p < 1e-100, 0, p) AS probability,
    row_number() OVER (PARTITION BY incident_id ORDER BY margin DESC, class_index)::INT AS rank
FROM cells"""

BATCH_PREDICT = f"""
WITH {SCORED_CTES}
SELECT incident_id, {TARGET} AS actual_label, prediction, predicted_label, confidence FROM scored"""

PREDICT_RECORDS = f"""
WITH {REQUEST_PREDICTION_CTES}
SELECT request_id, valid, prediction, predicted_label, confidence FROM scored
UNION ALL SELECT request_id, valid, NULL, NULL, NULL FROM validated WHERE NOT valid"""

PREDICT_RECORD_DETAILS = f"""
WITH {REQUEST_PREDICTION_CTES}
SELECT request_id, valid, xs AS features,
    list_transform(odds, lambda o: IF(o * confidence < 1e-100, 0, o * confidence)) AS probabilities,
    prediction, predicted_label
FROM scored
UNION ALL SELECT request_id, valid, NULL, NULL, NULL, NULL FROM validated WHERE NOT valid"""

CORRECT_PREDICTIONS = f"""
WITH {EVALUATION_CTES}
SELECT incident_id, {TARGET} AS actual_label, prediction, confidence FROM graded WHERE correct"""

ACCURACY = f"WITH {EVALUATION_CTES} SELECT {_HITS} FROM graded"

SAVED_MODEL_ACCURACY = f"""
WITH {EVALUATION_CTES}
SELECT {_HITS}, avg(({TARGET} = (SELECT mode({TARGET}) FROM incidents))::INT) AS majority_share,
    count(*) FILTER ({TARGET} NOT IN (SELECT label FROM model_labels WHERE feature = '{TARGET}'))
        AS n_unknown_class
FROM graded"""

CONFUSION_MATRIX = f"""
WITH {EVALUATION_CTES}
SELECT {TARGET} AS actual_label, predicted_label, count(*) AS n,
    n / sum(n) OVER (PARTITION BY {TARGET}) AS share
FROM graded GROUP BY 1, 2"""

CLASS_METRICS = f"""
WITH {EVALUATION_CTES},
counts AS (
    SELECT label, coalesce(a, 0) AS n_actual, coalesce(p, 0) AS n_predicted,
        coalesce(c, 0) AS n_correct
    FROM (
        SELECT {TARGET} AS label, count(*) AS a, count(*) FILTER (correct) AS c
        FROM graded GROUP BY 1)
    FULL JOIN (SELECT predicted_label AS label, count(*) AS p FROM graded GROUP BY 1) USING (label))
SELECT *, n_correct / nullif(n_predicted, 0) AS precision,
    n_correct / nullif(n_actual, 0) AS recall, 2 * n_correct / (n_actual + n_predicted) AS f1
FROM counts"""

ACCURACY_BY_REGION_YEAR = f"""
WITH {EVALUATION_CTES}
SELECT ['region_year', 'region', 'year', 'all'][grouping(region_txt, x_iyear) + 1] AS scope,
    region_txt, x_iyear::INT AS iyear, {_HITS}
FROM graded GROUP BY CUBE (region_txt, x_iyear) HAVING n > 0"""

CONFIDENCE_CALIBRATION = f"""
WITH {EVALUATION_CTES},
bins AS (
    SELECT least(floor(10 * confidence), 9)::INT AS bin, avg(confidence) AS mean_confidence, {_HITS}
    FROM graded GROUP BY 1)
SELECT bin, n, mean_confidence, accuracy, (sum(n) OVER higher)::BIGINT AS n_at_least,
    sum(n_correct) OVER higher / n_at_least AS accuracy_at_least
FROM bins WINDOW higher AS (ORDER BY bin DESC)"""

CLASS_ROC_AUC = f"""
WITH {EVALUATION_CTES},
cells AS (
    SELECT {TARGET}, unnest(classes).label AS label, round(unnest(odds) * confidence, 9) AS score
    FROM graded),
ranks AS (
    SELECT label, label = {TARGET} AS positive, rank() OVER (PARTITION BY label ORDER BY score)
        + (count(*) OVER (PARTITION BY label, score) - 1) / 2 AS mean_rank
    FROM cells)
SELECT code::INT AS class_index, label,
    count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (FROM model_labels WHERE feature = '{TARGET}') LEFT JOIN ranks USING (label) GROUP BY 1, 2"""

CONFIDENT_MISTAKES = f"""
WITH {EVALUATION_CTES},
mistakes AS (
    SELECT DISTINCT {TARGET} AS actual_label, incident_id, predicted_label,
        round(confidence, 9) AS confidence
    FROM graded WHERE NOT correct)
SELECT actual_label,
    row_number() OVER (PARTITION BY actual_label ORDER BY confidence DESC, incident_id)::INT
        AS rank,
    incident_id, predicted_label, confidence
FROM mistakes QUALIFY rank <= 20"""

FEATURE_ABLATION = f"""
WITH {EVALUATION_CTES},
variants AS (
    SELECT {TARGET}, classes, prediction, correct, slot,
        xs[:slot] || [means[slot + 1]] || xs[slot + 2:] AS held
    FROM (SELECT *, (SELECT {_MEANS} FROM graded) AS means, unnest(range(16)) AS slot FROM graded)),
outcomes AS (
    SELECT *, list_position(shifted, list_max(shifted)) AS winner
    FROM (SELECT *, {margins_sql("held")} AS shifted FROM variants))
SELECT slot::INT AS slot, feature, count(winner) AS n,
    count(*) FILTER (winner - 1 <> prediction) AS n_changed,
    avg((classes[winner].label = {TARGET})::INT) AS accuracy, avg(correct::INT) AS base_accuracy
FROM model_scales LEFT JOIN outcomes USING (slot) GROUP BY ALL"""

EXPLAIN_PREDICTIONS = f"""
WITH {SCORED_CTES},
once AS (
    SELECT DISTINCT ON (incident_id) *,
        list_transform(margins, lambda m, k: IF(k = prediction + 1, NULL, m)) AS others
    FROM scored),
duels AS (
    SELECT *, (SELECT {_MEANS} FROM once) AS means, list_position(others, list_max(others)) AS rival
    FROM once),
explained AS (
    SELECT *, list_transform(range(1, 17), lambda s:
        (classes[prediction + 1].weights[s] - classes[rival].weights[s]) * (xs[s] - means[s])
    ) AS parts
    FROM duels)
SELECT incident_id, predicted_label, classes[rival].label AS runner_up_label,
    top - margins[rival] AS lead,
    {list(FEATURES)}[list_position(parts, list_max(parts))] AS top_feature,
    list_max(parts) AS top_contribution
FROM explained"""

ESTIMATE_UNLABELED_TYPES = f"""
WITH {SCORED_CTES}
SELECT region_txt, coalesce({TARGET}, predicted_label) AS attack_type,
    count({TARGET}) AS n_recorded, count(*) - count({TARGET}) AS n_predicted,
    sum(total_casualties) AS total_casualties
FROM scored GROUP BY ALL"""

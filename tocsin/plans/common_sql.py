"""CTEs and SQL fragments shared by the DuckDB reference queries.

They favour clarity, using plain window functions and pairwise joins, and are implemented
independently of the Spark code they are compared against.
"""

from tocsin.schema import (
    CATEGORIES,
    DATE_FIELDS,
    FEATURES,
    FORM_FIELDS,
    INCIDENT_SCHEMA,
    MEASURES,
    TARGET,
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


UNSIGNED_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
DECIMAL_PATTERN = f" *[+-]?{UNSIGNED_DECIMAL_PATTERN}([eE][+-]?[0-9]+)? *"
CLEAN_MEASURE = f"CASE WHEN regexp_full_match(@, '{UNSIGNED_DECIMAL_PATTERN}') THEN @::DOUBLE ELSE 0 END"
RAW_MEASURE = (
    f"CASE WHEN regexp_full_match(@, '{DECIMAL_PATTERN}') THEN trim(@, ' ')::DOUBLE END"
)


def fill_missing_sql(table: str) -> str:
    """Build a query that fills null categories with ``Unknown`` and coerces measures to doubles."""
    return f"""SELECT * REPLACE (
        {expand_template("coalesce(@, 'Unknown') AS @", CATEGORIES)},
        {expand_template(CLEAN_MEASURE + " AS @", MEASURES)})
    FROM {table}"""


def assemble_features_sql(table: str, vocabulary_table: str) -> str:
    """Build a query that adds the 16 features to a null-filled table as ``x_<name>`` columns.

    Categorical columns are encoded using ``vocabulary_table``.
    """
    code_template = f"coalesce(l_@.code, (SELECT count(*) FROM {vocabulary_table} WHERE feature = '@'))::DOUBLE AS x_@"
    join_template = f"LEFT JOIN (FROM {vocabulary_table} WHERE feature = '@') l_@ ON l_@.label = t.@"
    return f"""SELECT t.*,
        {expand_template("coalesce(t.@, 0)::DOUBLE AS x_@", DATE_FIELDS + MEASURES)}, {expand_template(code_template, CATEGORIES)}
    FROM {table} t {expand_template(join_template, CATEGORIES, " ")}"""


def margins_sql(features_expr: str) -> str:
    """Build an expression for the saved model's per-class margins from a list of 16 feature values."""
    return f"list_transform(classes, lambda c: c.intercept + list_dot_product(c.weights, {features_expr}))"


def scoring_ctes(table: str) -> str:
    """Build the CTEs that score a null-filled table with the saved model, ending in ``scored``."""
    return f"""
model AS (
    SELECT list({{intercept: intercept, weights: weights, label: label}} ORDER BY code) AS classes
    FROM (
        SELECT class_index, intercept,
            list(IF(std_dev = 0, 0, coefficients[slot + 1] / std_dev) ORDER BY slot) AS weights
        FROM (SELECT *, unnest(range(16)) AS slot FROM model_weights) JOIN model_scales USING (slot)
        GROUP BY ALL)
    JOIN model_labels ON feature = '{TARGET}' AND code = class_index),
inputs AS (
    SELECT *, [{expand_template("x_@", FEATURES)}] AS xs, (SELECT classes FROM model) AS classes
    FROM ({assemble_features_sql(table, "model_labels")})),
scored AS (
    SELECT *, classes[prediction + 1].label AS predicted_label, 1 / list_sum(odds) AS confidence
    FROM (
        SELECT *, (list_position(margins, top) - 1)::INT AS prediction,
            list_transform(margins, lambda m: exp(m - top)) AS odds
        FROM (
            SELECT *, list_max(margins) AS top
            FROM (SELECT *, {margins_sql("xs")} AS margins FROM inputs))))"""


LABELLED = f"(FROM training_incidents WHERE {TARGET} IS NOT NULL)"
CLEAN_CTE = f"clean AS (SELECT *, nkill + nwound AS total_casualties FROM ({fill_missing_sql(LABELLED)}))"
RECENT_CTE = f"recent AS (SELECT *, nkill + nwound AS total_casualties FROM ({fill_missing_sql('incidents')}))"
RAW_CTE = f"raw AS (SELECT * REPLACE ({expand_template(RAW_MEASURE + ' AS @', MEASURES)}) FROM incidents)"
SCORED_CTES = f"{RECENT_CTE}, {scoring_ctes('recent')}"
EVALUATION_CTES = f"""{SCORED_CTES},
graded AS (
    SELECT *, predicted_label = {TARGET} AS correct FROM scored WHERE {TARGET} IS NOT NULL)"""

_FORM_INTEGER = (
    "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN try_cast(@ AS INT) END"
)
_FIELD_ERROR = f"""CASE
    WHEN coalesce(@, '') = '' THEN '@:missing'
    WHEN '@' NOT IN {CATEGORIES} AND ({_FORM_INTEGER}) IS NULL THEN '@:not_integer' END"""
VALIDATED_CTE = f"""validated AS (
    SELECT *, errors = '' AS valid
    FROM (SELECT *, concat_ws(',', {expand_template(_FIELD_ERROR, FORM_FIELDS)}) AS errors FROM form_requests))"""
REQUEST_PREDICTION_CTES = f"""{VALIDATED_CTE},
accepted AS (
    SELECT * REPLACE (
        {expand_template(_FORM_INTEGER + " AS @", DATE_FIELDS)},
        {expand_template(f"greatest({_FORM_INTEGER}, 0) AS @", MEASURES)})
    FROM validated WHERE valid),
{scoring_ctes("accepted")}"""

# Match each field with its leading comma. Fields are quoted (closing quote optional) or unquoted.
SPLIT_LINES_CTE = """split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: nullif(IF(
            starts_with(f, '"'), replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f
        ), '')) AS fields
    FROM incident_lines)"""


def _csv_field_sql(position: int, name: str, data_type: str) -> str:
    field_expr = f"fields[{position}]"
    if data_type == "string":
        return f"{field_expr} AS {name}"
    cast_expr = f"try_cast({field_expr} AS {data_type})"
    return f"CASE WHEN regexp_full_match({field_expr}, '[+-]?[0-9]+') THEN {cast_expr} END AS {name}"


_CSV_FIELDS = ", ".join(
    _csv_field_sql(position, field.name, field.dataType.simpleString())
    for position, field in enumerate(INCIDENT_SCHEMA, 1)
)
PARSED_LINES_CTES = f"""{SPLIT_LINES_CTE},
parsed_lines AS (
    SELECT *, len(fields) <> 19
        OR list_count(fields[1:4]) > list_count([incident_id, iyear, imonth, iday]) AS malformed
    FROM (
        SELECT file_id, fields, {_CSV_FIELDS} FROM split_lines
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''))"""

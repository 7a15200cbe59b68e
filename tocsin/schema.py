"""Column names and declared schemas of the incident tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INCIDENT_ID = "incident_id"
REQUEST_ID = "request_id"
RECEIVED_AT = "received_at"

DATE_FIELDS = ("iyear", "imonth", "iday")
# Death and injury counts: total, citizens of one tracked country, and perpetrators.
MEASURES = ("nkill", "nkillus", "nkillter", "nwound", "nwoundus", "nwoundte")
# Categorical features: location, target type, target nationality and weapon type.
CATEGORIES = (
    "country_txt",
    "region_txt",
    "provstate",
    "city",
    "targtype1_txt",
    "natlty1_txt",
    "weaptype1_txt",
)
# The attack type, which the classifier predicts.
TARGET = "attacktype1_txt"

# Model inputs; a feature's position here is its index (slot) in the feature vector.
FEATURES = DATE_FIELDS + MEASURES + CATEGORIES
# The same fields, ordered as on the request form.
FORM_FIELDS = DATE_FIELDS + CATEGORIES + MEASURES

TOTAL_CASUALTIES = "total_casualties"
# Fill value for missing strings.
UNKNOWN = "Unknown"


def _build_schema(*field_groups: tuple[Iterable[str], DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in field_groups for name in names]
    )


_TEXT_FIELDS = (
    "country_txt",
    "region_txt",
    "provstate",
    "city",
    "summary",
    TARGET,
    "targtype1_txt",
    "natlty1_txt",
    "weaptype1_txt",
)

# Measures are declared as strings because they arrive as raw, manually entered values.
INCIDENT_SCHEMA = _build_schema(
    ([INCIDENT_ID], LongType()),
    (DATE_FIELDS, IntegerType()),
    (_TEXT_FIELDS + MEASURES, StringType()),
)
RECEIVED_INCIDENT_SCHEMA = StructType(
    [*INCIDENT_SCHEMA, StructField(RECEIVED_AT, TimestampNTZType())]
)
FORM_SCHEMA = _build_schema((FORM_FIELDS, StringType()))
REQUEST_SCHEMA = _build_schema(
    ([REQUEST_ID], LongType()),
    ([RECEIVED_AT], TimestampNTZType()),
    (FORM_FIELDS, StringType()),
)
FILE_LINE_SCHEMA = _build_schema(
    (["file_id", "line_no"], LongType()), (["line_text"], StringType())
)

# Incident columns that a watch rule can match by equality.
RULE_CONDITIONS = ("region_txt", "country_txt", TARGET, "weaptype1_txt")
WATCH_RULE_SCHEMA = _build_schema(
    (["rule_id"], LongType()),
    (RULE_CONDITIONS, StringType()),
    (["min_casualties"], DoubleType()),
)

MODEL_LABEL_SCHEMA = _build_schema(
    (["feature", "label"], StringType()), (["code"], LongType())
)
MODEL_SCALE_SCHEMA = _build_schema(
    (["slot"], LongType()), (["feature"], StringType()), (["std_dev"], DoubleType())
)
MODEL_WEIGHT_SCHEMA = _build_schema(
    (["class_index"], LongType()),
    (["intercept"], DoubleType()),
    (["coefficients"], ArrayType(DoubleType())),
)

# Schemas of the tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "incidents": RECEIVED_INCIDENT_SCHEMA,
    "training_incidents": INCIDENT_SCHEMA,
    "incident_lines": FILE_LINE_SCHEMA,
    "form_requests": REQUEST_SCHEMA,
    "watch_rules": WATCH_RULE_SCHEMA,
    "model_labels": MODEL_LABEL_SCHEMA,
    "model_scales": MODEL_SCALE_SCHEMA,
    "model_weights": MODEL_WEIGHT_SCHEMA,
}

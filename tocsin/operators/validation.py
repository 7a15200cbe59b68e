"""Row-level validation of submitted records, so that one invalid record never fails the batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation_hints import isolate_codegen, with_pushdown_barrier
from tocsin.functions.parsing import parse_integer_sql
from tocsin.schema import DATE_FIELDS, FORM_FIELDS, MEASURES

_PARSED_NUMBER_COLUMNS = {name: f"_number_{name}" for name in DATE_FIELDS + MEASURES}


def validate_records(records: DataFrame, *, parse: bool = False) -> DataFrame:
    """Add ``valid``, ``n_errors`` and ``errors`` to records that contain the 16 form fields.

    A field is ``missing`` if it is null or empty. A date field or measure is ``not_integer`` unless
    it is a 32-bit integer, ignoring surrounding spaces. ``errors`` lists failures in form order,
    such as ``iyear:not_integer,city:missing``. Fields keep their submitted values unless ``parse``
    is set, which converts the date fields and measures to integers.
    """
    parse_exprs = (
        f"{isolate_codegen(parse_integer_sql(name, padded=True))} AS {parsed_col}"
        for name, parsed_col in _PARSED_NUMBER_COLUMNS.items()
    )
    errors_sql = isolate_codegen(
        f"concat_ws(',', {', '.join(map(_field_error_sql, FORM_FIELDS))})"
    )
    validated = with_pushdown_barrier(
        records.selectExpr("*", *parse_exprs), "errors", errors_sql
    )
    outputs = {
        "valid": "errors = ''",
        "n_errors": "IF(errors = '', 0, regexp_count(errors, ':'))",
    }
    if parse:
        outputs |= _PARSED_NUMBER_COLUMNS
    columns = {name: F.expr(expression) for name, expression in outputs.items()}
    return validated.withColumns(columns).drop(*_PARSED_NUMBER_COLUMNS.values())


def _field_error_sql(name: str) -> str:
    parse_failed = (
        f"{_PARSED_NUMBER_COLUMNS[name]} IS NULL"
        if name in _PARSED_NUMBER_COLUMNS
        else "false"
    )
    return f"""CASE
        WHEN {name} IS NULL OR string({name}) = '' THEN '{name}:missing'
        WHEN {parse_failed} THEN '{name}:not_integer'
    END"""

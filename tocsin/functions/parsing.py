"""Parse numbers and dates from manually entered columns. Malformed input never raises.

The parsers take column names. A column may contain strings or already be numeric, for example
after CSV schema inference.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.sql_text import quoted

# Possessive quantifiers prevent backtracking, keeping matching linear on long strings.
_DIGITS_AND_DOT = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_DECIMAL = rf" *+[+-]?{_DIGITS_AND_DOT}(?:[eE][+-]?[0-9]++)? *+"
_INTEGER = r"[+-]?[0-9]++"

# Candidate types for CSV schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _matches(name: str, pattern: str) -> str:
    return rf"CAST({quoted(name)} AS STRING) RLIKE r'\A(?:{pattern})\z'"


def _finite_number(name: str, pattern: str) -> str:
    column = quoted(name)
    cast_sql = f"try_cast({column} AS DOUBLE)"
    # Fast path: most values are a plain zero, so skip the regex for them.
    return f"""CASE
        WHEN typeof({column}) = 'string' AND CAST({column} AS STRING) = '0' THEN 0D
        WHEN (typeof({column}) <> 'string' OR {_matches(name, pattern)})
            AND abs({cast_sql}) < double('inf') THEN {cast_sql}
    END"""


def plain_number(name: str) -> Column:
    """Parse ASCII digits with at most one decimal point; return null for anything else."""
    is_negative = (
        f"typeof({quoted(name)}) <> 'string' AND try_cast({quoted(name)} AS DOUBLE) < 0"
    )
    return F.expr(f"IF({is_negative}, NULL, {_finite_number(name, _DIGITS_AND_DOT)})")


def measure_or_zero(name: str) -> Column:
    """Parse a casualty count for the model, using 0 for anything but an unsigned number."""
    return F.expr(measure_or_zero_sql(name))


def measure_or_zero_sql(name: str) -> str:
    """Return :func:`measure_or_zero` as a SQL string, for use inside larger expressions."""
    return f"greatest({_finite_number(name, _DIGITS_AND_DOT)}, 0D)"


def decimal_number(name: str) -> Column:
    """Parse a decimal with optional sign, exponent and space padding; return null if invalid."""
    return F.expr(_finite_number(name, _DECIMAL))


def narrowest_type(name: str) -> Column:
    """Return the ``INFERRED_TYPES`` index of the value's narrowest type, or null for null input."""
    return (
        F.when(F.isnull(quoted(name)), None)
        .when(F.isnotnull(whole_number(name, "int")), INFERRED_TYPES.index("int"))
        .when(
            ~F.expr(_matches(name, f"{_DECIMAL}| *+NaN *+")),
            INFERRED_TYPES.index("string"),
        )
        .when(F.isnotnull(whole_number(name, "bigint")), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )


def whole_number(name: str, sql_type: str = "int", *, padded: bool = False) -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; return null if invalid or out of range.

    With ``padded``, leading and trailing spaces are accepted.
    """
    return F.expr(parse_integer_sql(name, sql_type, padded=padded))


def parse_integer_sql(name: str, sql_type: str = "int", *, padded: bool = False) -> str:
    """Return :func:`whole_number` as a SQL string, for use inside larger expressions."""
    pattern = f" *+{_INTEGER} *+" if padded else _INTEGER
    return f"""CASE
        WHEN CAST({quoted(name)} AS STRING) = '0' THEN CAST(0 AS {sql_type})
        WHEN {_matches(name, pattern)} THEN try_cast({quoted(name)} AS {sql_type})
    END"""


def calendar_date(year_col: str, month_col: str, day_col: str) -> Column:
    """Build a date from three integer columns; return null if invalid or outside years 1-9999."""
    year_col, month_col, day_col = map(quoted, (year_col, month_col, day_col))
    timestamp_sql = (
        f"try_make_timestamp_ntz({year_col}, {month_col}, {day_col}, 0, 0, 0)"
    )
    return F.expr(
        f"IF({year_col} BETWEEN 1 AND 9999, CAST({timestamp_sql} AS DATE), NULL)"
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))

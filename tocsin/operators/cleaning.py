"""Cleaning rules for incident rows. All are projections or filters, so none causes a shuffle.

Dirty data is read in one of two ways. *Clean* rows, used by the model and the training reports,
have missing values imputed: null strings become ``Unknown`` and unparseable measures become 0.
*Raw* rows, used by the dataset reports, keep missing values as nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.parsing import decimal_number, measure_or_zero, plain_number
from tocsin.schema import FEATURES, MEASURES, TARGET, TOTAL_CASUALTIES, UNKNOWN


def drop_unlabeled(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Drop rows with a null label. An empty string counts as a label."""
    return df.filter(F.isnotnull(target))


def fill_unknown(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls with ``Unknown`` in the given string columns, or in all of them by default."""
    return df.fillna(UNKNOWN, subset=None if columns is None else list(columns))


def coerce_measures(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse measures as doubles, replacing null, negative and unparseable values with 0."""
    return df.withColumns({name: measure_or_zero(name) for name in columns})


def read_measures(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse measures as doubles without imputation. Unparseable values become null."""
    return df.withColumns({name: decimal_number(name) for name in columns})


def total_casualties(df: DataFrame) -> DataFrame:
    """Add the sum of ``nkill`` and ``nwound``. Both must already be numeric."""
    return df.withColumn(TOTAL_CASUALTIES, F.expr("nkill + nwound"))


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Return the labeled incidents with nulls filled, numeric measures and total casualties.

    Unlabeled rows are dropped first, so that a missing label never becomes the class ``Unknown``.
    """
    return total_casualties(coerce_measures(fill_unknown(drop_unlabeled(incidents))))


def project(
    df: DataFrame,
    columns: Sequence[str],
    rename: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Select and rename columns, optionally returning at most ``limit`` rows as a preview."""
    selected = df.select(*columns).withColumnsRenamed(dict(rename or {}))
    return selected if limit is None else selected.limit(limit)


def cleaning_audit(incidents: DataFrame) -> DataFrame:
    """Count the values per column that :func:`clean_incidents` drops, fills or coerces to zero.

    A single scan checks the label in all rows and the features in labeled rows.
    ``n_zeroed`` counts measure values that were non-null but unparseable.
    """
    parsed_measures = {f"_readable_{name}": plain_number(name) for name in MEASURES}

    def column_stats_sql(name: str) -> str:
        row_filter = "true" if name == TARGET else f"{TARGET} IS NOT NULL"
        zeroed = (
            f"{name} IS NOT NULL AND _readable_{name} IS NULL"
            if name in MEASURES
            else "false"
        )
        return f"""struct(
            '{name}' AS column_name,
            count_if({row_filter}) AS n_rows,
            count_if({row_filter} AND {name} IS NULL) AS n_null,
            count_if({row_filter} AND {zeroed}) AS n_zeroed)"""

    stats_sql = ", ".join(map(column_stats_sql, (TARGET, *FEATURES)))
    return incidents.withColumns(parsed_measures).selectExpr(
        f"inline(array({stats_sql}))"
    )

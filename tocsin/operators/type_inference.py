"""Per-file type inference for CSV columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.parsing import INFERRED_TYPES, narrowest_type
from tocsin.operators.lookup import lookup
from tocsin.sources.csv_files import COMPLETE, LINE, split_lines


def infer_column_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``inferred_type`` and ``n_values`` per ``file_id`` and ``column_name``.

    ``lines`` holds ``file_id``, ``line_no`` and ``line_text``. Lines with the wrong number of
    fields are ignored, as are headers, including repeated ones. A column without values defaults
    to string. All files are processed in one aggregation, regardless of their number or size.
    """
    headers = lines.filter("line_no = 1").select(
        "file_id", F.col(LINE).alias("_header")
    )
    fields = split_lines(lookup(lines, headers, ["file_id"]), list(columns))
    is_record = f"{COMPLETE} AND NOT {LINE} <=> _header"
    values_sql = ", ".join(f"IF(_is_record, {name}, NULL)" for name in columns)
    return (
        fields.withColumn("_is_record", F.expr(is_record))
        .selectExpr("file_id", f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy("file_id", "position")
        .agg(
            F.max(narrowest_type("value")).alias("type"),
            F.count("value").alias("n_values"),
        )
        .select(
            "file_id",
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            F.nvl(F.get(F.lit(list(INFERRED_TYPES)), "type"), F.lit("string")).alias(
                "inferred_type"
            ),
            "n_values",
        )
    )

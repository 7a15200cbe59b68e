"""CSV I/O: round-trip exports and ingestion of files that may contain malformed lines."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tocsin.concurrency import run_concurrently
from tocsin.functions.parsing import INFERRED_TYPES, narrowest_type, whole_number
from tocsin.functions.sql_text import quoted
from tocsin.schema import INCIDENT_SCHEMA
from tocsin.sources.filesystem import Location
from tocsin.sources.scratch import materialise

LINE = "line_text"
FILE = "file"
COMPLETE = "complete"
MALFORMED = "malformed"

# RFC 4180: quotes inside a field are doubled, and backslashes and spaces are literal characters.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so cap the records per exported file.
_RECORDS_PER_FILE = 1_000_000
_UNPARSED = "_unparsed"
# Patterns for detecting a line whose last field has an unclosed quote.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header.

    Fails without changing anything if the path exists. Empty strings are written the same as nulls.
    ``single_file`` repartitions the result to one partition and is intended for small extracts.
    """
    writer = (df.repartition(1) if single_file else df).write
    writer.options(
        **_DIALECT,
        **_MICROSECOND_FORMATS,
        maxRecordsPerFile=0 if single_file else _RECORDS_PER_FILE,
    ).csv(path, mode="errorifexists", header=True, lineSep="\n", emptyValue="")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`; fails if a header does not match the schema."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files and union them by column name; their columns and column order may differ.

    Columns in ``schema`` are cast to their declared types, with unparseable values set to null;
    other columns remain strings. Without a schema, each column is inferred as the narrowest type
    that fits its values across all files. In that case the files are parsed once and materialised
    in scratch space.

    Large files are read in parallel, and the job fails if a field contains a line break.
    ``multiline`` supports such fields, but reads each file in a single task.
    """
    read_files = _read_multiline_csv if multiline else _read_splittable_csv
    dfs = (
        read_files(spark, header, files)
        for header, files in _group_files_by_header(spark, path).items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    if schema is None:
        return _with_inferred_types(materialise(combined_df))
    fields_to_cast = [
        field
        for field in _non_string_fields(schema or [])
        if field.name in combined_df.columns
    ]
    # Many tools write integer columns that contain nulls as decimals, such as 2020.0.
    normalised_integers = {
        field.name: F.regexp_replace(F.trim(quoted(field.name)), r"\.0*\z", "")
        for field in fields_to_cast
        if isinstance(field.dataType, IntegralType)
    }
    cast_exprs = {field.name: _try_cast_field(field) for field in fields_to_cast}
    return combined_df.withColumns(normalised_integers).withColumns(cast_exprs)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the ``file`` and raw ``line_text`` of each line, skipping headers and blank lines.

    Pass ``spark.read`` or ``spark.readStream``. The first line of each file is always treated as
    the header. A line is blank if it is empty or contains only spaces.
    """

    # A task reads file splits sequentially. ``opening`` is a file path hash in a file's first split
    # and 0 in later splits, so a change to a new nonzero value marks a header line.
    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in batches:
            markers = batch["opening"].to_numpy()
            is_data_line = (markers == 0) | (
                markers == np.append(previous_marker, markers[:-1])
            )
            yield batch.select([FILE, LINE]).filter(is_data_line)
            previous_marker = markers[-1]

    lines_df = _read_text_lines(reader.option("recursiveFileLookup", True), path)
    data_lines_df = lines_df.mapInArrow(drop_headers, f"{FILE} string, {LINE} string")
    return data_lines_df.filter(F.trim(LINE) != "")


def split_lines(lines_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Add each line's fields as string columns and a ``complete`` flag for a correct field count.

    Empty and missing fields are null, and extra fields are dropped. An unclosed quote extends only
    to the end of its line, so a malformed record cannot corrupt the next one.
    """
    # Close a quote that opens a field at the end of a line, or the parser treats it as the value.
    line_expr = F.expr(f"""CASE
            WHEN ({LINE} = '"' OR endswith({LINE}, ',"')) AND regexp_count({LINE}, '"') % 2 = 1
            THEN concat({LINE}, '"') ELSE {LINE}
        END""")
    schema_ddl = ", ".join(
        f"{quoted(name)} string" for name in [*column_names, _UNPARSED]
    )
    fields = F.from_csv(
        line_expr, schema_ddl, {**_DIALECT, "columnNameOfCorruptRecord": _UNPARSED}
    )
    # The inline generator ensures each line is parsed once, regardless of downstream filters.
    parsed_df = lines_df.select("*", F.inline(F.array(fields)))
    return parsed_df.withColumn(COMPLETE, F.isnull(_UNPARSED)).drop(_UNPARSED)


def parse_lines(lines_df: DataFrame, schema: StructType = INCIDENT_SCHEMA) -> DataFrame:
    """Add each line's typed fields and a ``malformed`` flag.

    A line is malformed if it has too few or too many fields, or a value that cannot be cast to its
    column's type. Fields that parse successfully are kept.
    """
    fields_to_cast = _non_string_fields(schema)
    non_null_count = F.expr(
        " + ".join(
            ["0", *(f"int({quoted(f.name)} IS NOT NULL)" for f in fields_to_cast)]
        )
    )
    return (
        split_lines(lines_df, schema.names)
        .withColumn("_n_entered", non_null_count)
        .withColumns({field.name: _try_cast_field(field) for field in fields_to_cast})
        .withColumn(
            MALFORMED, ~F.col(COMPLETE) | (non_null_count < F.col("_n_entered"))
        )
        .drop(COMPLETE, "_n_entered")
    )


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw incident files, one record per line, keeping and flagging malformed lines."""
    return parse_lines(read_lines(spark.read, path)).drop(FILE, LINE)


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, files: str | list[str]
) -> DataFrame:
    """Read lines as text, since the CSV source drops lines of only tabs and control characters."""
    return reader.text(files, lineSep="\n").select(
        F.col("_metadata.file_path").alias(FILE),
        F.rtrim(F.make_valid_utf8("value"), F.lit("\r")).alias(LINE),
        F.expr(
            "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
        ),
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return glob-escaped file paths grouped by header, skipping files without a header."""
    files = sorted(
        map(
            unquote,
            spark.read.option("recursiveFileLookup", True).text(path).inputFiles(),
        )
    )
    headers = run_concurrently(
        spark, [Location(spark, file).first_line for file in files]
    )
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            files_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    if not files_by_header:
        raise FileNotFoundError(f"There is no CSV file with a header at {path}")
    return files_by_header


def _string_schema_from_header(header: str) -> str:
    column_names = (
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([header])))
    )
    return ", ".join(f"{quoted(name)} string" for name in column_names)


def _read_multiline_csv(
    spark: SparkSession, header: str, files: list[str]
) -> DataFrame:
    reader = spark.read.schema(_string_schema_from_header(header)).options(**_DIALECT)
    return reader.csv(files, header=True, multiLine=True)


def _read_splittable_csv(
    spark: SparkSession, header: str, files: list[str]
) -> DataFrame:
    """Read one record per line, skipping blank lines and any line identical to the header."""
    line = F.col(LINE)
    error_message = F.format_string(
        "A record in %s spans lines; read it as multi-line CSV", FILE
    )
    has_unclosed_quote = line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    data_lines_df = _read_text_lines(spark.read, files).filter(
        (line != header) & (F.trim(line) != "")
    )
    validated_df = data_lines_df.select(
        F.when(has_unclosed_quote, F.raise_error(error_message))
        .otherwise(line)
        .alias(LINE)
    )
    return validated_df.select(
        F.inline(
            F.array(F.from_csv(LINE, _string_schema_from_header(header), _DIALECT))
        )
    )


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types; columns with no values remain strings."""
    type_indices = df.agg(*(F.max(narrowest_type(name)) for name in df.columns)).first()
    dtypes = (INFERRED_TYPES[-1 if index is None else index] for index in type_indices)
    return df.select(
        [F.col(quoted(name)).cast(dtype) for name, dtype in zip(df.columns, dtypes)]
    )


def _non_string_fields(schema: StructType | list) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, StringType)]


def _try_cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return whole_number(field.name, field.dataType.simpleString())
    return F.col(quoted(field.name)).try_cast(field.dataType)

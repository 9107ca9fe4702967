"""Read input files (Parquet, or CSV with a header) and write CSV output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.operators.columns import (
    conform_to_schema,
    find_column,
    nullify_missing_markers,
)
from skymart.operators.materialize import materialize
from skymart.sources.csv_pieces import CHUNK_COLUMN, split_into_chunks, has_open_quotes
from skymart.sources.positions import with_file_position
from skymart.sources.tables import ordered_writes, overwrite_output, list_data_files

# A DataFrame, or the path to a Parquet or CSV file or directory.
Source = DataFrame | str

# Spark splits a CSV file across tasks only if it has no line breaks inside quoted fields. Setting
# this to true or false skips the extra scan that detects them.
MULTILINE_SETTING = "spark.skymart.csv.multiLine"

# Cap the output file size so that a single task can read a whole file in a few seconds if needed.
_MAX_ROWS_PER_FILE = 500_000

# RFC 4180: a header line, with quotes inside a field escaped by doubling.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path` with CSV files with headers, preserving leading and trailing whitespace."""
    writer = rows.write.format("csv").partitionBy(*partition_by)
    writer = writer.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    )
    overwrite_output(rows, writer, path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Values round-trip, except that empty strings become null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n"
    )
    return reader.csv(path).to(schema)


def read_input(
    spark: SparkSession, source: Source, keep_markers: bool = False
) -> DataFrame:
    """Read Parquet files or CSV files that share one header. A DataFrame is returned unchanged.

    CSV columns are read as strings, and missing-value markers such as NA become null unless
    `keep_markers` is set. Mismatched headers fail the job, and invalid quoting raises
    `BrokenCsvError` with the file and line number. Use `skymart.sources.csv_lines` to read such
    files and quarantine the malformed lines.
    """
    if isinstance(source, DataFrame):
        return source
    files = (
        [source] if source.endswith(".parquet") else list_data_files(spark, source, 2)
    )
    if any(file.endswith(".parquet") for file in files):
        return spark.read.parquet(source)
    # Spark's header validation also fails on unnamed columns, so skip it for a single file.
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=len(files) == 1)
    multiline_setting = spark.conf.get(MULTILINE_SETTING, None)
    is_multiline = (
        multiline_setting.lower() == "true"
        if multiline_setting
        else has_open_quotes(spark, source)
    )
    df = reader.csv(source, multiLine=is_multiline)
    if is_multiline:
        with ordered_writes(spark):
            chunks_path = split_into_chunks(spark, source, df.columns)
        df = reader.csv(chunks_path, df.schema, multiLine=True).drop(CHUNK_COLUMN)
    return df if keep_markers else nullify_missing_markers(df)


def read_records(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    first_id: int = 0,
    **defaults: object,
) -> DataFrame:
    """Read an input and cast it to `schema`, matching columns by name.

    The schema's first column is the ID. If the input lacks it, increasing IDs are generated in file
    order from `first_id`. Other missing columns are filled from `defaults`; a missing column with
    no default raises immediately.
    """
    df = read_input(spark, source)
    for name, value in defaults.items():
        if not find_column(df, name):
            df = df.withColumn(name, F.lit(value))
    id_column = schema.names[0]
    if find_column(df, id_column):
        return conform_to_schema(df, schema)
    typed_df = conform_to_schema(df, schema[1:])
    if isinstance(source, DataFrame):
        indexed_df = materialize(
            typed_df.withColumn(id_column, F.monotonically_increasing_id())
        )
    else:
        indexed_df = with_file_position(typed_df, id_column)
    return indexed_df.withColumn(id_column, F.col(id_column) + first_id).to(schema)

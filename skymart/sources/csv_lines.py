"""Line-based parser for CSV deliveries in which each file has its own header.

Spark's CSV reader applies one header to a whole directory and silently repairs malformed quoting.
This parser resolves columns by name per file and reports any line that is not strict CSV instead
of repairing it. Only the headers are shuffled; data lines stay in their input partitions,
regardless of file size.
"""

import string
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.numbers import is_decimal_text, is_integer_text, is_missing
from skymart.operators.columns import conform_to_schema, nullify_missing_markers
from skymart.operators.materialize import broadcast_if_small
from skymart.schemas import CANONICAL, CANONICAL_COLUMNS
from skymart.sources.positions import with_file_position

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Ordered from narrowest to widest: each type can represent the values of those before it.
_INFERRED_TYPES = ["empty", "integer", "double", "string"]


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null for empty or malformed lines."""
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_LINE_PATTERN), matches)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its doubled quotes.

    Applied per field because a higher-order function would disable code generation.
    """
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _normalize_column_name(name: Column) -> Column:
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


class CsvLines:
    """A delivery as rows of file_name, line_no and line_text. A file's first line is its header."""

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "CsvLines":
        """Read the files in a directory, numbering each file's lines from 0."""
        scan_df = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line_text"),
        )
        return cls(with_file_position(scan_df, "line_no", per_file=True))

    def check_headers(self) -> DataFrame:
        """Validate each header against the canonical schema, reporting missing and extra fields."""
        padded_names = F.filter("names", lambda name: name != F.trim(name))
        matched_count = len(CANONICAL_COLUMNS) - F.size("missing")
        return self._headers().select(
            "file_name",
            F.col("width").alias("header_fields"),
            F.size(padded_names).alias("padded_names"),
            (F.col("width") - matched_count).alias("extra_fields"),
            F.array_join("missing", ",").alias("missing_columns"),
            "loadable",
            "data_lines",
        )

    def records(self) -> DataFrame:
        """Return a typed canonical record for each valid data line. See `left_out` for rejects."""
        value_columns = (
            unquote(F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(CANONICAL_COLUMNS)
        )
        valid_lines = self._data_lines().filter(
            F.col("loadable") & _line_error_reason().isNull()
        )
        raw_df = valid_lines.select("file_name", "line_no", *value_columns)
        typed_df = conform_to_schema(raw_df, CANONICAL, keep=("file_name", "line_no"))
        return nullify_missing_markers(typed_df, CANONICAL_COLUMNS)

    def left_out(self) -> DataFrame:
        """Return the files and lines that `records` rejects, with the reason.

        A rejected file is listed once, by its header line.
        """
        header_error = F.when(F.col("width") == 0, "broken_header").otherwise(
            "missing_columns"
        )
        rejected_files = self._stored_headers.filter(~F.col("loadable")).select(
            "file_name",
            F.col("header_no").alias("line_no"),
            header_error.alias("reason"),
            F.col("header_text").alias("line_text"),
        )
        rejected_lines = (
            self._data_lines()
            .filter(F.col("loadable") & _line_error_reason().isNotNull())
            .select(
                "file_name",
                "line_no",
                _line_error_reason().alias("reason"),
                "line_text",
            )
        )
        return rejected_files.unionByName(rejected_lines)

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, per file and column."""
        value = F.col("value")
        type_rank = (
            F.when(is_integer_text(value), 1)
            .when(is_decimal_text(value), 2)
            .otherwise(3)
        )
        column_stats = (
            self._data_lines()
            .filter(_line_error_reason().isNull())
            .select("file_name", F.posexplode("fields").alias("place", "field"))
            .withColumn("value", unquote(F.col("field")))
            .filter(~is_missing(value))
            .groupBy("file_name", "place")
            .agg(F.max(type_rank).alias("type_rank"), F.count("*").alias("values_seen"))
        )
        header_columns = self._stored_headers.select(
            "file_name", F.posexplode("names").alias("place", "name")
        )
        return (
            header_columns.unionByName(column_stats, allowMissingColumns=True)
            .groupBy("file_name", (F.col("place") + 1).alias("position"))
            .agg(
                F.trim(F.max("name")).alias("column_name"),
                F.get(F.lit(_INFERRED_TYPES), F.zeroifnull(F.max("type_rank"))).alias(
                    "inferred_type"
                ),
                F.zeroifnull(F.max("values_seen")).alias("values_seen"),
            )
        )

    def _headers(self) -> DataFrame:
        """Return one row per file; `places` holds the field index of each canonical column."""
        # Selecting the header text in this aggregation would make Spark sort all lines.
        file_stats = self.lines.groupBy("file_name").agg(
            F.min("line_no").alias("line_no"),
            F.count_if(F.col("line_text") != "").alias("filled_lines"),
        )
        headers = (
            self.lines.join(broadcast_if_small(file_stats), ["file_name", "line_no"])
            .groupBy("file_name", F.col("line_no").alias("header_no"), "filled_lines")
            .agg(F.min("line_text").alias("header_text"))
        )
        names = F.coalesce(
            F.transform(split_fields(F.col("header_text")), unquote), F.array()
        )
        normalized_names = F.transform("names", _normalize_column_name)
        parsed_headers = headers.withColumn("names", names).withColumn(
            "keys", normalized_names
        )
        canonical = F.lit(list(CANONICAL_COLUMNS))
        indexes = F.transform(
            canonical, lambda name: F.array_position("keys", name).cast("int") - 1
        )
        missing = F.array_sort(F.array_except(canonical, "keys"))
        return parsed_headers.withColumns(
            {
                "width": F.size("names"),
                "places": indexes,
                "missing": missing,
                "loadable": F.size(missing) == 0,
                "data_lines": F.col("filled_lines")
                - (F.col("header_text") != "").cast("long"),
            }
        )

    @cached_property
    def _stored_headers(self) -> DataFrame:
        return broadcast_if_small(self._headers())

    def _data_lines(self) -> DataFrame:
        """Return non-header lines split into `fields` and joined to their file's header metadata."""
        header_metadata = self._stored_headers.select(
            "file_name", "header_no", "width", "places", "loadable"
        )
        # Use explode so that each line is split once instead of again for every filter.
        fields = F.explode(F.array(split_fields(F.col("line_text"))))
        return (
            self.lines.join(header_metadata, "file_name")
            .filter(F.col("line_no") > F.col("header_no"))
            .withColumn("fields", fields)
        )


def _line_error_reason() -> Column:
    return (
        F.when(F.col("line_text") == "", "empty_line")
        .when(F.col("fields").isNull(), "broken_line")
        .when(F.size("fields") > F.col("width"), "too_many_fields")
    )

"""Split multiline CSV files into chunks that can be read in parallel.

Spark reads a file with line breaks inside quotes in a single task, because it cannot tell whether
an input split starts inside a field. It also lets an unclosed quote consume the following rows.
This module evaluates each split for both initial states (outside and inside quotes), then
propagates the state across splits to locate record boundaries and malformed quoting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skymart.operators.materialize import broadcast_if_small, cached
from skymart.operators.ordering import preceding_rows_window
from skymart.session import new_scratch_path
from skymart.sources.positions import SPLIT_COLUMNS, with_split_metadata

CHUNK_COLUMN = "_piece"

# Only a leading quote starts a quoted field; any other quote in an unquoted field is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)'
_ENDS_INSIDE_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
_ENDS_OUTSIDE_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"


class BrokenCsvError(ValueError):
    """A quoted field is never closed, or its closing quote is followed by other text."""


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field or has malformed quoting."""
    line = F.col("value")
    is_open = line.contains('"') & ~line.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)
    return not spark.read.text(path).filter(is_open).isEmpty()


def split_into_chunks(spark: SparkSession, path: str, header: list[str]) -> str:
    """Copy CSV files to a shared scratch directory as one chunk per split, each with a header.

    Returns the output directory, partitioned by the input's partition columns and then by
    `CHUNK_COLUMN`. Reading the chunks in path order preserves the original record order.
    Raises `BrokenCsvError` on invalid quoting.
    """
    output_path = new_scratch_path(spark, "csv-pieces")
    # The dummy option gives this scan its own cache entry in case another thread reads this path.
    scan_df = spark.read.option("cutInto", output_path).text(path, lineSep="\n")
    partition_columns = scan_df.columns[1:]
    with cached(with_split_metadata(scan_df)) as lines:
        splits = broadcast_if_small(
            _assign_splits_to_chunks(_summarize_splits(lines, partition_columns))
        )
        if (
            bad_split := splits.dropna(subset="bad_line")
            .orderBy(*SPLIT_COLUMNS)
            .first()
        ):
            location = f"line {bad_split.bad_line} of {bad_split['_file']}"
            raise BrokenCsvError(
                f"The quoted field that reaches {location} does not end properly."
            )
        _write_chunks(lines, splits, header, partition_columns, output_path)
    return output_path


def _write_chunks(
    lines: DataFrame,
    splits: DataFrame,
    header: list[str],
    partition_columns: list[str],
    output_path: str,
) -> None:
    header_text = ",".join(
        '"' + name.replace('"', '""') + '"'
        for name in header
        if name not in partition_columns
    )
    header_line = F.when(
        F.col("crlf"), header_text.replace("\n", "\r\n") + "\r"
    ).otherwise(header_text)
    headers = splits.filter("needs_header").withColumns(
        {"_sequence": F.lit(-1), "value": header_line}
    )
    chunk_id = F.expr(f"if(_sequence <= lent_until, lent_to, {CHUNK_COLUMN})")
    columns = [*partition_columns, CHUNK_COLUMN, "_split_start", "_sequence", "value"]
    (
        lines.join(splits.drop(*partition_columns), SPLIT_COLUMNS)
        .withColumn(CHUNK_COLUMN, chunk_id)
        .select(columns)
        .union(headers.select(columns))
        .repartition(CHUNK_COLUMN)
        .sortWithinPartitions(columns[:-1])
        .drop("_split_start", "_sequence")
        .write.partitionBy(*partition_columns, CHUNK_COLUMN)
        .option("maxRecordsPerFile", 0)
        .text(output_path, lineSep="\n")
    )


def _propagate_quote_state(
    transitions: DataFrame, preceding_window: WindowSpec
) -> tuple[DataFrame, list[Column]]:
    """Compute whether each row starts inside quotes, for both initial states (outside, inside).

    `ends[0]` and `ends[1]` are a row's end states when it starts outside and inside quotes. If they
    are equal, the row resets the state to that value. Otherwise it preserves or toggles the state,
    so only the parity of the toggles matters.
    """
    end_states = F.col("ends")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(end_states[0] == end_states[1], end_states[0] != flipped),
        ignorenulls=True,
    )
    transitions = transitions.withColumn(
        "flipped",
        F.count_if(end_states[0] & ~end_states[1]).over(preceding_window) % 2 == 1,
    )
    start_states = [
        F.coalesce("settled", F.lit(initial)) != flipped for initial in (False, True)
    ]
    return (
        transitions.withColumn("settled", last_reset.over(preceding_window)),
        start_states,
    )


def _summarize_splits(lines: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Return one row per split. Arrays hold the results for starting outside and inside quotes."""
    line = F.col("value")
    position = F.col("_sequence")
    line_variants = line, F.concat(F.lit('"'), line)
    quoted_lines = lines.filter(line.contains('"')).select(
        *SPLIT_COLUMNS,
        position,
        F.array(
            *(text.rlike(_ENDS_INSIDE_QUOTES_PATTERN) for text in line_variants)
        ).alias("ends"),
        F.array(
            *(text.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN) for text in line_variants)
        ).alias("closes"),
    )
    quoted_lines, start_states = _propagate_quote_state(
        quoted_lines, preceding_rows_window("_sequence", within=tuple(SPLIT_COLUMNS))
    )
    ends_inside, ends_outside = (
        [F.col(name)[state.cast("int")] for state in start_states]
        for name in ("ends", "closes")
    )
    malformed_flags = [
        ~(is_open | is_closed)
        for is_open, is_closed in zip(ends_inside, ends_outside, strict=True)
    ]
    quote_stats = quoted_lines.groupBy(*SPLIT_COLUMNS).agg(
        F.array(*(F.max_by(is_open, position) for is_open in ends_inside)).alias(
            "ends"
        ),
        F.array(
            *(F.min(F.when(is_malformed, position)) for is_malformed in malformed_flags)
        ).alias("broken_at"),
        F.min(F.when(ends_outside[1], position)).alias("closed_at"),
        F.max(position).alias("last_quote_at"),
    )
    line_stats = lines.groupBy(*SPLIT_COLUMNS, *partition_columns).agg(
        F.min(position).alias("first"),
        F.count("*").alias("lines"),
        F.max(line.rlike(r"\S")).alias("filled"),
        F.min_by(line.endswith("\r"), position).alias("crlf"),
    )
    end_states = F.coalesce("ends", F.lit([False, True]))
    return line_stats.join(quote_stats, SPLIT_COLUMNS, "left").withColumn(
        "ends", end_states
    )


def _assign_splits_to_chunks(splits: DataFrame) -> DataFrame:
    """Assign each split a chunk ID and find its first malformed line (`bad_line`).

    Lines up to `lent_until` continue an earlier record, so they go to that record's chunk, `lent_to`.
    """
    preceding_window = preceding_rows_window("_split_start", within=("_file",))
    splits, (starts_inside, _) = _propagate_quote_state(splits, preceding_window)
    state_index = starts_inside.cast("int")
    has_record_start = ~starts_inside | F.col("closed_at").isNotNull()
    later_quoted_splits = F.count("last_quote_at").over(
        preceding_window.orderBy(F.desc("_split_start"))
    )
    is_unclosed = F.col("ends")[state_index] & (later_quoted_splits == 0)
    error_position = F.coalesce(
        F.col("broken_at")[state_index], F.when(is_unclosed, F.col("last_quote_at"))
    )
    chunk_id = F.format_string(
        "%012d", F.count("*").over(preceding_rows_window(*SPLIT_COLUMNS))
    )
    return splits.withColumn(CHUNK_COLUMN, chunk_id).withColumns(
        {
            "lent_until": F.when(
                starts_inside, F.coalesce("closed_at", F.col("first") + F.col("lines"))
            ),
            "lent_to": F.max(F.when(has_record_start, F.col(CHUNK_COLUMN))).over(
                preceding_window
            ),
            "needs_header": has_record_start & F.max("filled").over(preceding_window),
            "crlf": F.first("crlf").over(preceding_window),
            "bad_line": F.zeroifnull(F.sum("lines").over(preceding_window))
            + error_position
            - F.col("first")
            + 1,
        }
    )

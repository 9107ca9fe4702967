import csv
import itertools
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skymart.cleaning import jobs
from skymart.schemas import CANONICAL_COLUMNS, INT, LONG, TEXT, layout
from skymart.session import SPARK_ERRORS
from skymart.sources import queries
from skymart.sources.csv_lines import CsvLines, split_fields, unquote
from skymart.sources.csv_pieces import BrokenCsvError
from skymart.sources.database import URL_SETTING, Database, DatabaseError
from skymart.sources.files import (
    MULTILINE_SETTING,
    read_input,
    read_records,
    read_written_csv,
    write_csv,
)
from skymart.sources.tables import ParquetTable, read_table
from skymart.staging.area import stage_year
from tests.support import (
    data_file_mtimes,
    make_deliveries,
    make_df,
    collect_sorted,
    read_table_rows,
)

HEADER = ",".join(CANONICAL_COLUMNS)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "NA",
        "遅𝔸",
        "\0",
        "\ufeff",
    ]
    texts = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product(tokens, repeat=n)
    ]
    values = [(text, index, text) for index, text in enumerate(texts)]
    df = make_df(spark, "first string, id int, last string", values)
    write_csv(df, str(tmp_path))
    assert collect_sorted(
        read_written_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted(df)


def test_write_csv_refuses_to_overwrite_input_or_unrelated_files(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path))
    with pytest.raises(FileExistsError, match="part-"):
        write_csv(read_input(spark, str(tmp_path)), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    files_before = set(tmp_path.iterdir())
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(3), str(tmp_path))
    assert set(tmp_path.iterdir()) == files_before


def test_csv_row_ids_follow_file_order_across_splits(spark, tmp_path, set_conf):
    (tmp_path / "a.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(5000)))
    (tmp_path / "b.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(5000, 5100))
    )
    set_conf("spark.sql.files.maxPartitionBytes", "4000")
    assert (
        read_input(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )
    records_df = read_records(spark, str(tmp_path), layout(row_id=LONG, n=INT))
    assert collect_sorted(records_df) == [(n, n) for n in range(5100)]


def test_parquet_row_ids_are_assigned_without_copying_files(spark, tmp_path, set_conf):
    for name, numbers in (("a", range(5000)), ("b", range(5000, 5100))):
        pq.write_table(
            pa.table({"n": numbers}), tmp_path / f"{name}.parquet", row_group_size=500
        )
    set_conf("spark.sql.files.maxPartitionBytes", "4000")
    records_df = read_records(spark, str(tmp_path), layout(row_id=LONG, n=INT))
    assert records_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_sorted(records_df) == [(n, n) for n in range(5100)]
    assert collect_sorted(records_df.filter("n = 4321")) == [(4321, 4321)]
    assert any(file.endswith("/a.parquet") for file in records_df.inputFiles())


@pytest.mark.parametrize("declared", [None, "true"])
def test_multiline_csv_is_not_split_at_quoted_newlines(
    spark, tmp_path, set_conf, declared
):
    (tmp_path / "a.csv").write_text(
        "note\n" + "plain\n" * 2000 + '"two\nlines"\n' * 1000
    )
    set_conf("spark.sql.files.maxPartitionBytes", "4000")
    if declared:
        set_conf(MULTILINE_SETTING, declared)
    note_counts_df = read_input(spark, str(tmp_path)).groupBy("note").count()
    assert collect_sorted(note_counts_df) == [("plain", 2000), ("two\nlines", 1000)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_chunks(spark, tmp_path, set_conf, ending):
    # The notes are synthetic, built to resemble field and record boundaries.
    rng = random.Random(3)
    tokens = ["a", " ", ",", '"', '"', "\n", "\n", "\r\n", "\\", "遅"]

    def make_note() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(8)))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 5 + ["plain", 'stray 5"']
        )

    expected = []
    for name, numbers in (("a", range(3000)), ("b", range(3000, 4000))):
        records = [
            "first,n,last",
            *(f"{make_note()},{n},{make_note()}" for n in numbers),
        ]
        (tmp_path / f"{name}.csv").write_bytes(ending.join(records).encode())
        parsed = csv.reader(record.replace(ending, "\n") for record in records[1:])
        expected += [
            (int(n), int(n), first or None, last or None) for first, n, last in parsed
        ]
    schema = layout(row_id=LONG, n=INT, first=TEXT, last=TEXT)
    assert collect_sorted(read_records(spark, str(tmp_path), schema)) == expected

    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    assert len(read_input(spark, str(tmp_path)).inputFiles()) > 60
    assert collect_sorted(read_records(spark, str(tmp_path), schema)) == expected


def test_fields_with_trailing_newlines_do_not_prevent_chunking(
    spark, tmp_path, set_conf
):
    notes = ["ends here\n", *["plain"] * 3000, "long\n" * 900, "last"]
    fields = (f'"{note}"' if "\n" in note else note for note in notes)
    (tmp_path / "a.csv").write_text("\n".join(["note", *fields, ""]))
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    assert (
        read_input(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 15
    )
    records_df = read_records(spark, str(tmp_path), layout(row_id=LONG, note=TEXT))
    assert collect_sorted(records_df) == list(enumerate(notes))


@pytest.mark.parametrize(
    ("folder", "name", "extra"),
    [("year=2015", "note", {"year": 2015}), (".", "long\nnote", {})],
)
def test_chunks_preserve_partition_columns_and_multiline_headers(
    spark, tmp_path, set_conf, folder, name, extra
):
    (tmp_path / folder).mkdir(exist_ok=True)
    (tmp_path / folder / "a.csv").write_text(f'"{name}"\n' + '"two\nlines"\n' * 500)
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    df = read_input(spark, str(tmp_path))
    assert len(df.inputFiles()) > 5
    assert [row.asDict() for row in df.collect()] == [
        {name: "two\nlines", **extra}
    ] * 500


@pytest.mark.parametrize(
    ("later", "line"), [("plain", 12), ('"cut off too', 802), ('"fine, thanks"', 802)]
)
def test_unterminated_quote_raises_with_file_and_line_number(
    spark, tmp_path, set_conf, later, line
):
    # The corruption in this file is synthetic.
    remarks = {10: '"cut off', 800: later}
    lines = (f"{n},{remarks.get(n, '')}" for n in range(1000))
    (tmp_path / "a.csv").write_text("\n".join(["n,remarks", *lines, ""]))
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    with pytest.raises(BrokenCsvError, match=f"line {line} of .*a.csv"):
        read_input(spark, str(tmp_path))


def test_jobs_write_no_output_on_unterminated_quote(spark, tmp_path):
    # The corruption in this file is synthetic.
    (tmp_path / "a.csv").write_text(f'{HEADER}\n2015,"cut off\n2015,1\n')
    feed_path = str(tmp_path / "a.csv")
    output_path = str(tmp_path / "output")
    deliveries = make_deliveries(spark, [{}])
    cleaning_jobs = jobs.clean_2015_feed, jobs.clean_2022_feed, jobs.clean_2023_feed
    for job in (*cleaning_jobs, jobs.label_2022_feed):
        with pytest.raises(BrokenCsvError, match="line 2 of"):
            job(spark, feed_path, output_path)
    with pytest.raises(BrokenCsvError, match="line 2 of"):
        stage_year(
            spark,
            output_path,
            2015,
            feed_path,
            deliveries.airlines,
            deliveries.airports,
        )
    assert not (tmp_path / "output").exists()


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(SPARK_ERRORS):
        read_input(spark, str(tmp_path)).collect()


def test_parquet_format_is_detected_from_directory_contents(spark, tmp_path):
    make_df(spark, "note string", [("NA",)]).write.parquet(str(tmp_path / "table"))
    records_df = read_records(
        spark, str(tmp_path / "table"), layout(row_id=LONG, note=TEXT)
    )
    assert collect_sorted(records_df) == [(0, "NA")]


def test_unnamed_index_column_is_ignored(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff,Note\n7,NA\n8,x\n", encoding="utf-8")
    records_df = read_records(spark, str(tmp_path), layout(row_id=LONG, note=TEXT))
    assert collect_sorted(records_df) == [(0, None), (1, "x")]


def test_csv_directory_scan_matches_csv_lines_table_scan(
    spark, folders, tmp_path, set_conf
):
    lines = sorted(
        tuple(row.values()) for row in read_table_rows(folders["small"], "csv_lines")
    )
    for name, file_lines in itertools.groupby(lines, key=lambda line: line[0]):
        text = "".join(f"{line_text}\r\n" for _, _, line_text in file_lines)
        (tmp_path / name.rpartition("/")[2]).write_text(
            "\ufeff" + text, encoding="utf-8"
        )
    basename = F.substring_index("file_name", "/", -1)
    table_scan_df = queries.csv_scan(spark, folders["small"])
    expected = collect_sorted(table_scan_df.withColumn("file_name", basename))
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    records_df = CsvLines.from_folder(spark, str(tmp_path)).records()
    assert collect_sorted(records_df.withColumn("file_name", basename)) == expected


def test_rejected_files_and_lines_are_reported_with_reasons(spark):
    # The malformed lines are synthetic.
    files = {
        "good": [HEADER, "2015,1", "", '2015,"cut off', "," * 13, HEADER],
        "short": ["year,month", "2015,1"],
        "broken": ['"' + HEADER, "2015,1"],
    }
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts)
    ]
    csv_lines = CsvLines(
        make_df(spark, "file_name string, line_no long, line_text string", lines)
    )
    assert collect_sorted(csv_lines.records(), "line_no", "year", "airline") == [
        (1, 2015, None),
        (5, None, "airline"),
    ]
    assert collect_sorted(csv_lines.left_out(), "file_name", "line_no", "reason") == [
        ("broken", 0, "broken_header"),
        ("good", 2, "empty_line"),
        ("good", 3, "broken_line"),
        ("good", 4, "too_many_fields"),
        ("short", 0, "missing_columns"),
    ]


def test_split_fields_handles_very_long_lines(spark):
    line = ",".join(['"' + 'x""' * 100_000 + '"', *['"y"'] * 20_000])
    fields_col = F.transform(split_fields(F.col("line")), unquote)
    (fields,) = make_df(spark, "line string", [(line,)]).select(fields_col).first()
    assert fields == ['x"' * 100_000, *["y"] * 20_000]


def test_limit_scan_applies_optional_row_limit(spark, folders):
    all_rows = collect_sorted(read_table(spark, folders["small"], "flights"))
    limited_rows = collect_sorted(queries.limit_scan(spark, folders["small"]))
    assert len(set(limited_rows)) == len(limited_rows) == 1000
    assert set(limited_rows) <= set(all_rows)
    assert (
        collect_sorted(queries.limit_scan(spark, folders["small"], limit=None))
        == all_rows
    )


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), layout(year=INT, note=TEXT), ("year",)
    )
    table.create().append_values([(1, "a"), (2, "b"), (3, "c")])
    return table


def test_create_preserves_existing_rows(table):
    assert table.create().read().count() == 3


def test_partition_overwrite_clears_target_partitions_without_new_rows(spark, table):
    mtimes_before = data_file_mtimes(f"{table.path}/year=3")
    df = make_df(spark, table.schema, [(1, "x"), (1, "y"), (3, "not asked for")])
    assert table.replace_exactly([1, 2, 4], df) == {1: 2, 2: 0, 4: 0}
    assert collect_sorted(table.read()) == [(1, "x"), (1, "y"), (3, "c")]
    assert data_file_mtimes(f"{table.path}/year=3") == mtimes_before


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") < 99, "new").otherwise(F.raise_error("stop"))
    df = spark.range(100).select(F.lit(1).alias("year"), failing_col.alias("note"))
    for write in (table.append, table.replace_partitions):
        with pytest.raises(SPARK_ERRORS):
            write(df)
        assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_append_ignores_temporary_files_from_interrupted_write(spark, table):
    stale_task_dir = f"{table.path}/_temporary/0/task_0_m_000000/year=1"
    make_df(spark, "note string", [("half done",)]).write.parquet(stale_task_dir)
    table.append_values([(4, "d")])
    assert collect_sorted(table.read(), "note") == [("a",), ("b",), ("c",), ("d",)]


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(("batch_size", "connections"), [(1, 1), (3, 4)])
def test_jdbc_round_trip_preserves_values(spark, url, batch_size, connections):
    texts = [None, "", " pad ", "Case", "遅延𝔸", "x" * 40_000]
    values = [(index, None, text) for index, text in enumerate(texts)]
    df = make_df(spark, "id long, year int, note string", values)
    database = Database(spark, url, batch_size=batch_size, connections=connections)
    database.append(df, "notes")
    assert collect_sorted(database.extract("notes", "id")) == collect_sorted(df)


def test_extract_deduplicates_rows_from_retried_inserts(spark, url, set_conf):
    set_conf(URL_SETTING, url)
    for _ in range(2):
        Database.of_session(spark).append(spark.range(20), "ids")
    assert collect_sorted(Database(spark, url).extract("ids", "id")) == collect_sorted(
        spark.range(20)
    )


def test_connection_failure_raises_database_error(spark):
    database = Database(spark, "jdbc:derby:memory:never_created")
    with pytest.raises(DatabaseError, match="write to ids"):
        database.append(spark.range(1), "ids")
    with pytest.raises(DatabaseError, match="read ids"):
        database.extract("ids", "id")

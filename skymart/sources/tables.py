"""Read and write path-based Parquet tables."""

import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Matches every file name that does not start with Spark's "part-" prefix.
_NON_PART_FILE_GLOB = "{p,pa,par,part,[!p]*,p[!a]*,pa[!r]*,par[!t]*,part[!-]*}"

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16


class LayoutError(ValueError):
    """Raised when a table's stored partition layout differs from the expected one."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table `name` under `base_dir`."""
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, limit: int | None = None
) -> DataFrame:
    """Read table `name` from `base_dir`, optionally limited to `limit` arbitrary rows."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df if limit is None else df.limit(limit)


def list_data_files(spark: SparkSession, path: str, limit: int) -> list[str]:
    """Return the paths of up to `limit` non-empty data files. A table may have millions."""
    files_df = spark.read.format("binaryFile").load(path)
    return [row.path for row in files_df.select("path").head(limit)]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


@contextmanager
def unsorted_writes(
    spark: SparkSession, open_files: int = _MAX_OPEN_FILES
) -> Iterator[None]:
    """Enable concurrent output writers so that tasks skip the sort before a partitioned write.

    By default each task sorts all its rows by partition, in memory or on disk. In this context a
    task only sorts its remaining rows once it reaches `open_files` partitions. A custom value
    already set on the session is respected.

    On exit the limit is set to 16 rather than unset, because a write that another thread has
    already planned without a sort would fail if the setting were removed.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) not in (None, str(_MAX_OPEN_FILES)):
        yield
        return
    spark.conf.set(MAX_OPEN_FILES_SETTING, open_files)
    try:
        yield
    finally:
        spark.conf.set(MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)


def ordered_writes(spark: SparkSession) -> AbstractContextManager:
    """Lift the writer limit left by `unsorted_writes`, so sorted rows are not sorted again."""
    has_default_limit = spark.conf.get(MAX_OPEN_FILES_SETTING, None) == str(
        _MAX_OPEN_FILES
    )
    return unsorted_writes(spark, 2**31 - 1) if has_default_limit else nullcontext()


def overwrite_output(rows: DataFrame, writer: DataFrameWriter, path: str) -> None:
    """Write `rows` to `path` using `writer`, overwriting the output of any previous run.

    Spark clears a directory before overwriting it. If the directory contains anything other than
    Spark part files, or any input file of `rows`, raise `FileExistsError` and leave it unchanged.
    """
    try:
        writer.mode("error").save(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        reader = rows.sparkSession.read.option("recursiveFileLookup", True)
        if _have_common_file(reader.text(path), rows):
            raise FileExistsError(
                f"Writing to {path} would remove input part- files."
            ) from None
        if non_part_files := reader.text(
            path, pathGlobFilter=_NON_PART_FILE_GLOB
        ).inputFiles():
            raise FileExistsError(
                f"Writing to {path} would remove {min(non_part_files)}."
            ) from None
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def _have_common_file(left: DataFrame, right: DataFrame) -> bool:
    """Check for a shared input file. Compares in the JVM, which already holds both file lists."""
    to_seq = left.sparkSession._jvm.scala.Predef.genericWrapArray
    return (
        to_seq(left._jdf.inputFiles())
        .intersect(to_seq(right._jdf.inputFiles()))
        .nonEmpty()
    )


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema. Supports one writer at a time.

    Spark commits an append or a partition overwrite only after all of its tasks have succeeded,
    so a failed one leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def create(self) -> "ParquetTable":
        """Create an empty table if it does not exist."""
        self._writer(self.no_rows()).mode("ignore").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the table's current files. Files added later are not included in the DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_small_df(self.spark, [], self.schema)

    def require_layout(self) -> None:
        """Raise `LayoutError` if the stored data is not partitioned by `partition_by`.

        With mixed partition layouts, Spark either fails to read a table or silently skips files.
        """
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        stored_df = self.spark.read.schema(StructType(data_fields[:1])).parquet(
            self.path
        )
        partition_cols = tuple(stored_df.columns[1:])
        if partition_cols != self.partition_by and (
            partition_cols or list_data_files(self.spark, self.path, 1)
        ):
            raise LayoutError(
                f"{self.path} is partitioned by {list(partition_cols)}, not by {list(self.partition_by)}."
            )

    def partitions_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read only the stored partitions that appear in `rows`, pruning all others."""
        partition_key = F.concat_ws("/", *self.partition_by)
        key_rows = (
            rows.select(*self.partition_by).distinct().select(partition_key).collect()
        )
        affected_keys = F.split(F.lit(",".join(key for (key,) in key_rows)), ",")
        return self.read().filter(F.array_contains(affected_keys, partition_key))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table.

        A random attempt ID gives each append its own temporary directory. With the shared default,
        Hadoop would also commit the finished tasks of an earlier, killed application's append.
        """
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1
        }
        self._writer(rows).options(**attempt_options).mode("append").parquet(self.path)

    def append_values(self, rows: Iterable[Sequence]) -> None:
        """Append a few metadata rows as a single file, so that they become visible atomically."""
        self.append(create_small_df(self.spark, rows, self.schema).coalesce(1))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        overwrite_output(rows, self._writer(rows).format("parquet"), self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions that appear in `rows` (dynamic partition overwrite)."""
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_exactly(
        self, partition_values: Collection[int], rows: DataFrame
    ) -> dict[int, int]:
        """Overwrite the given top-level partitions from `rows`, clearing any that get no rows.

        Returns the number of rows written per partition.
        """
        row_counts = self._write_counted(
            self.replace_partitions, partition_values, rows
        )
        partition_col = self.partition_by[0]
        for value, count in row_counts.items():
            if (
                not count
                and not self.read().filter(F.col(partition_col) == value).isEmpty()
            ):
                self._write_empty(f"{partition_col}={value}")
        return row_counts

    def append_counted(
        self, partition_values: Collection[int], rows: DataFrame
    ) -> dict[int, int]:
        """Append matching `rows` to the given top-level partitions and return each row count."""
        return self._write_counted(self.append, partition_values, rows)

    def _write_counted(
        self,
        write_fn: Callable[[DataFrame], None],
        partition_values: Collection[int],
        rows: DataFrame,
    ) -> dict[int, int]:
        if not partition_values:
            return {}
        partition_col = F.col(self.partition_by[0])
        # Observe in the write tasks, whose metrics are counted only once even after a retry.
        observation = Observation()
        count_exprs = (
            F.count_if(partition_col == value).alias(str(value))
            for value in partition_values
        )
        write_fn(
            rows.filter(partition_col.isin(list(partition_values))).observe(
                observation, *count_exprs
            )
        )
        return {int(value): count for value, count in observation.get.items()}

    def _write_empty(self, partition_dir: str) -> None:
        top_level_col, *nested_cols = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != top_level_col]
        )
        partition_table = ParquetTable(
            self.spark, f"{self.path}/{partition_dir}", schema, tuple(nested_cols)
        )
        partition_table.overwrite(self.no_rows())

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.schema.names).write.partitionBy(*self.partition_by)

"""Parallel reads and writes of relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.columns import (
    MissingColumnsError,
    exact_col,
    find_column,
    quote_identifier,
)
from skymart.session import SPARK_ERRORS, is_local_mode, new_scratch_path

URL_SETTING = "spark.skymart.jdbc.url"


class DatabaseError(RuntimeError):
    """The database could not be reached or rejected a statement."""


@dataclass(frozen=True)
class Database:
    """A JDBC data source. `options` holds extra Spark JDBC options, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the session's `URL_SETTING`.

        In local mode this defaults to a new embedded Derby database. Executors in other processes
        cannot access an embedded database, so the setting is required on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise DatabaseError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        derby_path = urlparse(new_scratch_path(spark, "derby")).path
        return cls(spark, f"jdbc:derby:{derby_path};create=true")

    @classmethod
    def of_year(cls, spark: SparkSession, year: int) -> "Database":
        """Return the database for `year` by filling the {year} placeholder in `URL_SETTING`."""
        url_template = spark.conf.get(URL_SETTING, "")
        if "{year}" not in url_template:
            raise DatabaseError(f"Set {URL_SETTING} to an address with {{year}} in it.")
        return cls(spark, url_template.replace("{year}", str(year)))

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows in batches, one transaction per connection. Creates the table if absent."""
        writer = rows.repartition(self.connections).write.format("jdbc").mode("append")
        with _wrap_database_errors(f"write to {table}"):
            writer.options(
                **self._settings(dbtable=table, batchsize=self.batch_size)
            ).save()

    def read(self, table: str, id_column: str | None = None) -> DataFrame:
        """Read a full table, partitioned on the integer `id_column` or else over one connection.

        TIME columns are read as strings in the database's format, with all-zero fractional seconds
        removed. Spark would otherwise convert them to timestamps shifted by the system time zone.
        """
        with _wrap_database_errors(f"read {table}"):
            schema_df = self._load(dbtable=table)
            options = self._ranges(table, schema_df, id_column) if id_column else {}
            time_columns = [
                column.name
                for column in schema_df.schema
                if column.metadata.get("logical_time_type")
            ]
            if time_columns:
                options["customSchema"] = ", ".join(
                    f"{quote_identifier(name)} STRING" for name in time_columns
                )
            df = self._load(dbtable=table, fetchsize=self.batch_size, **options)
        return df.withColumns(
            {
                name: F.regexp_replace(exact_col(name), r"\.0+\z", "")
                for name in time_columns
            }
        )

    def extract(self, table: str, id_column: str) -> DataFrame:
        """Read and deduplicate a table written by `append` from rows with a unique `id_column`.

        A write task that is lost after committing is retried and inserts its rows twice. Source
        rows have distinct IDs, so retries are the only cause of duplicates, which are safe to drop.
        """
        return self.read(table, id_column).distinct()

    def _ranges(
        self, table: str, schema_df: DataFrame, id_column: str
    ) -> dict[str, object]:
        partition_column = find_column(schema_df, id_column)
        if partition_column is None:
            raise MissingColumnsError([id_column])
        quoted_column = self._quoted(partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS low_id, MAX({quoted_column}) AS high_id FROM {table}"
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        return {
            "partitionColumn": partition_column,
            "lowerBound": int(lower_bound or 0),
            "upperBound": int(upper_bound or 0),
            "numPartitions": self.connections,
        }

    def _load(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._settings(**options)).load()
        )

    def _settings(self, **options: object) -> dict[str, object]:
        return {"url": self.url, **options, **self.options}

    def _quoted(self, name: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote + name.replace(quote, quote * 2) + quote


@contextmanager
def _wrap_database_errors(action: str) -> Iterator[None]:
    try:
        yield
    except SPARK_ERRORS as error:
        raise DatabaseError(f"Could not {action} in the database.") from error

"""Tables maintained incrementally by streaming aggregations.

None uses a watermark, because late records must always be counted. State holds one row per route,
airport and date, or aircraft, and partial aggregation reduces hot keys before the state store.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.analytics.aircraft import filter_flown_legs
from skymart.functions.dates import flight_date, month_key
from skymart.functions.labels import is_flag_set
from skymart.functions.times import is_clock_time
from skymart.reports.standard import Reports
from skymart.schemas import DATE, DOUBLE, INT, LONG, ROUTE_KEYS, TEXT, layout
from skymart.sources.tables import ParquetTable
from skymart.streaming.change_log import ChangeLog
from skymart.streaming.sinks import StreamRun
from skymart.warehouse.star import Star
from skymart.warehouse.totals import cancellation_rate, fact_aggregates


class RouteDelayReport:
    """Maintain the route delay report from a stream of facts, with airport names from `star`."""

    _SCHEMA = layout(
        origin=TEXT,
        origin_state=TEXT,
        destination=TEXT,
        destination_state=TEXT,
        avg_arrival_delay=LONG,
    )

    def __init__(self, path: str, star: Star, more_than: int = 50) -> None:
        self.table = ParquetTable(star.airports.sparkSession, path, self._SCHEMA)
        self.reports = Reports.of(star)
        self.more_than = more_than

    def start(self, facts: DataFrame, runner: StreamRun) -> StreamingQuery:
        self.table.create()
        measures = ("flights", "arrival_minutes", "arrivals_measured")
        route_totals = facts.groupBy(*ROUTE_KEYS).agg(*fact_aggregates(measures))
        return runner.aggregate(route_totals, self._store, "complete")

    def _store(self, route_totals: DataFrame, _batch_id: int) -> None:
        reports = replace(self.reports, by_route=route_totals)
        self.table.overwrite(reports.route_avg_delay(self.more_than))

    def read(self) -> DataFrame:
        return self.table.read()


class DailyCancellations:
    """Count flights and cancellations per origin and valid date. Late records update past dates."""

    _SCHEMA = layout(
        origin_airport=TEXT,
        flight_date=DATE,
        flights=LONG,
        cancellations=LONG,
        cancellation_rate=DOUBLE,
        flight_month=INT,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, self._SCHEMA, ("flight_month",))

    def start(self, flights: DataFrame, runner: StreamRun) -> StreamingQuery:
        keys = ["origin_airport", "flight_date"]
        daily_totals = (
            flights.withColumns(
                {"flight_date": flight_date(), "flight_month": month_key()}
            )
            .dropna(subset=keys)
            .groupBy(*keys, "flight_month")
            .agg(
                F.count("*").alias("flights"),
                F.count_if(is_flag_set(F.col("cancelled"))).alias("cancellations"),
            )
        )
        return runner.upsert(
            daily_totals.select("*", cancellation_rate()), self.table, keys
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("flight_month")


class AircraftPositions:
    """Track each aircraft's totals and latest leg by departure time, handling out-of-order records.

    Any batch can update any aircraft, so no partitioning scheme would keep rewrites small. Updates
    are written to a change log instead.
    """

    _SCHEMA = layout(
        tail_number=TEXT,
        legs=LONG,
        total_distance=LONG,
        last_record_id=LONG,
        last_date=DATE,
        last_departure_time=TEXT,
        last_airport=TEXT,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = ChangeLog(spark, path, self._SCHEMA, ["tail_number"])

    def start(self, flights: DataFrame, runner: StreamRun) -> StreamingQuery:
        leg = F.struct(
            F.col("flight_date").alias("last_date"),
            F.col("departure_time").alias("last_departure_time"),
            F.col("record_id").alias("last_record_id"),
            F.col("destination_airport").alias("last_airport"),
        )
        aircraft_totals = (
            filter_flown_legs(flights)
            .withColumn("flight_date", flight_date())
            .filter(
                F.col("flight_date").isNotNull()
                & is_clock_time(F.col("departure_time"))
            )
            .groupBy("tail_number")
            .agg(
                F.count("*").alias("legs"),
                F.sum("distance").alias("total_distance"),
                F.max(leg).alias("last"),
            )
            .select("tail_number", "legs", "total_distance", "last.*")
        )
        self.log.table.create()
        return runner.aggregate(aircraft_totals, self.log.upsert, "update")

    def read(self) -> DataFrame:
        return self.log.read()

"""The eight standard reports.

All fact rows are counted, including cancelled flights and duplicates. Reports group by name, so
codes that share a name are merged and null names form their own group. Averages are truncated
toward zero to whole minutes unless `exact` is set.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.schemas import ROUTE_KEYS
from skymart.warehouse.star import Star
from skymart.warehouse.totals import (
    avg_arrival_delay,
    avg_departure_delay,
    cancellation_rate,
    aggregate_facts,
    roll_up_totals,
)

REPORT_NAMES = (
    "route_avg_delay",
    "route_total_distance",
    "route_cancellation_rate",
    "airline_monthly_delay",
    "airline_monthly_flights",
    "airline_monthly_cancellation_rate",
    "state_cancellation_rate",
    "daily_cancellations",
)

_ROUTE_COLUMNS = ("origin", "destination")
_ROUTE_STATE_COLUMNS = ("origin", "origin_state", "destination", "destination_state")
_AIRLINE_MONTH_COLUMNS = ("airline", "year", "month")


@dataclass(frozen=True)
class Reports:
    """Reports over one warehouse snapshot. All eight are derived from two aggregate tables."""

    star: Star
    by_route: DataFrame
    by_airline_day: DataFrame

    @classmethod
    def of(cls, star: Star) -> "Reports":
        """Build lazy reports, each of which scans the fact table when it runs."""
        return cls(
            star,
            by_route=aggregate_facts(star.facts, *ROUTE_KEYS),
            by_airline_day=aggregate_facts(star.facts, "airline_key", "date_key"),
        )

    def route_avg_delay(
        self, flight_threshold: int = 50, exact: bool = False
    ) -> DataFrame:
        """Return average arrival delay per route above `flight_threshold`, highest first."""
        routes = _filter_by_flight_count(
            roll_up_totals(self.star, self.by_route, *_ROUTE_STATE_COLUMNS),
            flight_threshold,
        )
        return _build_ranked_report(
            routes, _ROUTE_STATE_COLUMNS, avg_arrival_delay(exact)
        )

    def route_total_distance(self) -> DataFrame:
        """Return total scheduled miles per route, highest first."""
        routes = roll_up_totals(self.star, self.by_route, *_ROUTE_COLUMNS)
        return _build_ranked_report(routes, _ROUTE_COLUMNS, F.col("total_distance"))

    def route_cancellation_rate(self, flight_threshold: int = 50) -> DataFrame:
        """Return the percentage cancelled per route above `flight_threshold`, highest first."""
        routes = roll_up_totals(self.star, self.by_route, *_ROUTE_COLUMNS)
        return _build_ranked_report(
            _filter_by_flight_count(routes, flight_threshold),
            _ROUTE_COLUMNS,
            cancellation_rate(),
        )

    def airline_monthly_delay(self, exact: bool = False) -> DataFrame:
        """Return average arrival and departure delay per airline and month.

        Within each month, the highest arrival delay comes first.
        """
        avg_delays = (avg_arrival_delay(exact), avg_departure_delay(exact))
        return _build_monthly_report(self._airline_months(), *avg_delays)

    def airline_monthly_flights(self) -> DataFrame:
        """Return the flight count per airline and month, highest first within each month."""
        return _build_monthly_report(
            self._airline_months(), F.col("flights").alias("total_flights")
        )

    def airline_monthly_cancellation_rate(
        self, flight_threshold: int = 100
    ) -> DataFrame:
        """Return the percentage cancelled per airline and month above `flight_threshold`."""
        return _build_monthly_report(
            _filter_by_flight_count(self._airline_months(), flight_threshold),
            cancellation_rate(),
        )

    def state_cancellation_rate(self, flight_threshold: int = 50) -> DataFrame:
        """Return the percentage cancelled per destination state above `flight_threshold`."""
        states = roll_up_totals(self.star, self.by_route, "destination_state")
        states = states.withColumnRenamed("destination_state", "dest_state")
        return _build_ranked_report(
            _filter_by_flight_count(states, flight_threshold),
            ("dest_state",),
            cancellation_rate(),
        )

    def daily_cancellations(self) -> DataFrame:
        """Return cancellations per day of the month across all months and years, highest first."""
        days = roll_up_totals(self.star, self.by_airline_day, "day")
        return _build_ranked_report(
            days, ("day",), F.col("cancellations").alias("daily_cancellations")
        )

    def _airline_months(self) -> DataFrame:
        return roll_up_totals(self.star, self.by_airline_day, *_AIRLINE_MONTH_COLUMNS)


def _filter_by_flight_count(totals: DataFrame, flight_threshold: int) -> DataFrame:
    return totals.filter(F.col("flights") > flight_threshold)


def _build_ranked_report(
    totals: DataFrame, group_columns: tuple[str, ...], measure: Column
) -> DataFrame:
    report = totals.select(*group_columns, measure)
    return report.orderBy(F.desc_nulls_last(report.columns[-1]), *group_columns)


def _build_monthly_report(totals: DataFrame, *measures: Column) -> DataFrame:
    report = totals.select(*_AIRLINE_MONTH_COLUMNS, *measures)
    sort_measure = report.columns[len(_AIRLINE_MONTH_COLUMNS)]
    return report.orderBy("year", "month", F.desc_nulls_last(sort_measure), "airline")

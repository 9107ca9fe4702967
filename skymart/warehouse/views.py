"""Expose the warehouse tables as SQL views for ad hoc queries."""

from skymart.warehouse.star import Star

# Columns whose CamelCase name cannot be derived by capitalising the snake_case name.
_CAMEL_CASE_OVERRIDES = {"flight_id": "FlightID", "iata_code": "IATA_CODE"}


def create_views(star: Star) -> None:
    """Register each table as a temporary view under both its snake_case and CamelCase names.

    This lets SQL written for a relational copy of the warehouse, with names such as
    FactFlight.ArrivalDelay, run unchanged. Note that Spark's AVG over integers is fractional.
    """
    tables = {
        "fact_flight": star.facts,
        "dim_date": star.dates,
        "dim_airline": star.airlines,
        "dim_airport": star.airports,
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        df.toDF(*map(_to_camel_case, df.columns)).createOrReplaceTempView(
            _to_camel_case(name)
        )


def _to_camel_case(name: str) -> str:
    return _CAMEL_CASE_OVERRIDES.get(name) or name.title().replace("_", "")

"""Compare late-record detection with a sequential Python reference, at and around the threshold."""

import datetime
import random

import pytest

from skymart.quality.records import find_late_records
from tests.support import make_flights, collect_sorted


@pytest.mark.parametrize("more_than_days", [0, 7, 8])
def test_late_records_match_sequential_scan_in_arrival_order(spark, more_than_days):
    rng = random.Random(4)
    overrides = []
    max_dates = {}
    expected = []
    for record_id in range(1, 601):
        source_year = rng.choice([2015, 2016])
        offset = record_id // 5 - rng.randrange(14)
        date = datetime.date(source_year, 1, 1) + datetime.timedelta(offset)
        overrides.append(
            dict(
                source_year=source_year, year=date.year, month=date.month, day=date.day
            )
        )
        days_late = (max_dates.setdefault(source_year, date) - date).days
        if days_late > more_than_days:
            expected.append(
                (record_id, source_year, date, max_dates[source_year], days_late)
            )
        max_dates[source_year] = max(max_dates[source_year], date)
    invalid_dates = [{"day": None}, {"month": 2, "day": 30}, {"year": 2017}]
    assert (
        collect_sorted(
            find_late_records(
                make_flights(spark, overrides + invalid_dates), more_than_days
            )
        )
        == expected
    )

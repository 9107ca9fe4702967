"""Deterministic synthetic values for fields that are missing from a feed.

Each value is derived from a hash of the seed, the row id and a salt. Unlike `rand()`, the result
does not depend on partitioning or on task and micro-batch retries.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.functions.labels import CANCELLATION_REASONS, NOT_CANCELLED
from skymart.functions.times import DAYTIME_HOURS, NIGHT, NIGHT_HOURS, format_time

DEFAULT_SEED = 0
CANCELLATION_PROBABILITY = 0.1

# Inclusive (min, max) range of generated distances for each haul label.
HAUL_DISTANCE_RANGES = {
    "Short Haul >1500Mi": (100, 150),
    "Medium Haul <3000Mi": (100, 250),
    "Long Haul <6000Mi": (200, 450),
}

_TAIL_CHARACTERS = string.ascii_uppercase + string.digits


@dataclass(frozen=True, eq=False)
class SeededRandom:
    """Reproducible per-row random values. Different salts give independent values."""

    row_id: Column
    seed: int = DEFAULT_SEED

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(self.seed), self.row_id.cast("long"), F.lit(salt))

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return F.shiftrightunsigned(self._bits(salt), 11) / 2.0**53

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from `low` to `high`, inclusive."""
        return F.pmod(self._bits(salt), high - low + 1).cast("int") + low

    def one_of(self, salt: str, choices: Sequence[str]) -> Column:
        """Pick one of `choices` uniformly at random."""
        return F.element_at(F.lit(list(choices)), self.between(salt, 1, len(choices)))


def generate_tail_number(airline: Column, rng: SeededRandom) -> Column:
    """Generate a tail number from 'N', three random characters and an airline suffix.

    The suffix is the last two characters of the airline code, or 'XX' if it is null or too short.
    """
    char_indices = (
        rng.between(f"tail {position}", 1, len(_TAIL_CHARACTERS))
        for position in range(3)
    )
    random_chars = (
        F.substring(F.lit(_TAIL_CHARACTERS), index, 1) for index in char_indices
    )
    suffix = F.when(F.length(airline) >= 2, F.substring(airline, -2, 2)).otherwise("XX")
    return F.concat(F.lit("N"), *random_chars, suffix)


def generate_distance(
    haul: Column,
    rng: SeededRandom,
    distance_ranges: dict[str, tuple[int, int]] = HAUL_DISTANCE_RANGES,
) -> Column:
    """Generate a distance within the haul label's range, or null for an unknown label."""
    return F.coalesce(
        *(
            F.when(haul == label, rng.between("distance", *bounds))
            for label, bounds in distance_ranges.items()
        )
    )


def generate_departure_time(period: Column, rng: SeededRandom) -> Column:
    """Generate a time within the given period of the day, or null for an unknown period.

    Night departures are equally likely to fall before or after midnight.
    """
    late_hour, early_hour = (rng.between("hour", *bounds) for bounds in NIGHT_HOURS)
    hour = F.when(
        period == NIGHT,
        F.when(rng.fraction("midnight") < 0.5, late_hour).otherwise(early_hour),
    )
    for name, bounds in DAYTIME_HOURS.items():
        hour = hour.when(period == name, rng.between("hour", *bounds))
    return format_time(hour, rng.between("minute", 0, 59), rng.between("second", 0, 59))


def generate_cancelled_flag(
    rng: SeededRandom, probability: float = CANCELLATION_PROBABILITY
) -> Column:
    """Return 1 with the given probability, otherwise 0."""
    return (rng.fraction("cancelled") < probability).cast("int")


def generate_cancellation_reason(cancelled: Column, rng: SeededRandom) -> Column:
    """Any of the four reasons for a cancelled flight, 'No Cancellation' for the others."""
    reason = rng.one_of("reason", list(CANCELLATION_REASONS.values()))
    return F.when(cancelled == 1, reason).otherwise(NOT_CANCELLED)

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skymart.analytics.queries import sample_flights_by_airline
from skymart.functions.draws import SeededRandom
from skymart.operators.materialize import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    materialize,
)
from skymart.operators.ordering import (
    compute_id_ranges,
    with_preceding_max,
    with_position,
)
from skymart.operators.sampling import stratified_sample
from tests.support import make_df, collect_sorted, read_table_rows


@pytest.fixture(scope="module")
def ordered_rows():
    """Return sorted (group, id, value) rows with IDs on both sides of block and span boundaries."""
    rng = random.Random(1)
    ids = {
        boundary + offset
        for boundary in (0, 2**16, -(2**16), 2**40, -(2**40))
        for offset in range(-3, 3)
    }
    ids |= {
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**bits), 2**bits) for bits in range(63)),
    }
    values = [None, *range(500)]
    return [
        (group, row_id, rng.choice(values))
        for group in (1, 2)
        for row_id in sorted(ids)
    ]


@pytest.fixture
def shuffled(spark, ordered_rows):
    shuffled_rows = random.Random(2).sample(ordered_rows, len(ordered_rows))
    return make_df(spark, "g int, id long, value int", shuffled_rows)


@pytest.mark.parametrize("below", [None, 0, 40])
def test_with_position_ranks_by_id_within_group(shuffled, ordered_rows, below):
    groups = itertools.groupby(ordered_rows, key=lambda row: row[0])
    expected = [
        (*row, position)
        for _, rows in groups
        for position, row in enumerate(list(rows)[:below])
    ]
    assert (
        collect_sorted(
            with_position(shuffled, "place", within="g", by="id", below=below)
        )
        == expected
    )


def test_with_preceding_max_matches_reference(shuffled, ordered_rows):
    def preceding_max(group, row_id):
        values = (
            v for g, i, v in ordered_rows if g == group and i < row_id and v is not None
        )
        return max(values, default=None)

    expected = [(*row, preceding_max(*row[:2])) for row in ordered_rows]
    assert (
        collect_sorted(
            with_preceding_max(shuffled, "peak", "value", within="g", by="id")
        )
        == expected
    )


def test_with_position_spreads_large_group_across_partitions(spark):
    df = spark.range(0, 2**25, 2**5).withColumn("g", F.lit(1))
    numbered_df = with_position(df, "place", within="g", by="id")
    partition_stats = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("place") * 2**5 != F.col("id"))
    )
    assert all(
        row_count < 2**20 / 2 and mismatches == 0
        for _, row_count, mismatches in partition_stats.collect()
    )


def test_id_ranges_are_contiguous_balanced_and_cover_all_ids(spark):
    ranges = compute_id_ranges(spark.range(3000).selectExpr("id * id AS id"), "id", 3)
    assert (ranges[0][0], ranges[-1][1]) == (-(2**63), 2**63 - 1)
    assert all(
        last + 1 == first for (_, last), (first, _) in itertools.pairwise(ranges)
    )
    assert [math.isqrt(first) for first, _ in ranges[1:]] == pytest.approx(
        [1000, 2000], abs=60
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000000", True), ("100", False)])
def test_broadcast_if_small_respects_size_limit(
    spark, set_conf, capsys, limit, is_broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    joined_df = spark.range(1000).join(broadcast_if_small(spark.range(100)), "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 100


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_stratified_sample_selects_lowest_random_keys_per_stratum(spark, one_in):
    stratum = F.when(F.col("id") >= 1000, "hot").when(F.col("id") >= 1, "warm")
    df = spark.range(60_000).withColumn("stratum", stratum)
    keyed_rows = df.select(
        "stratum", SeededRandom(F.col("id"), 3).fraction("sample"), "id"
    ).collect()
    strata = defaultdict(list)
    for name, random_key, row_id in keyed_rows:
        strata[name].append((random_key, row_id))
    expected = [
        (row_id, name, len(members))
        for name, members in strata.items()
        for _, row_id in sorted(members)[: math.ceil(len(members) / one_in)]
    ]
    sample = stratified_sample(df.repartition(5), ["stratum"], "id", one_in, seed=3)
    assert collect_sorted(sample) == sorted(expected)


def test_flight_sample_has_exact_sizes_and_no_bias(spark, data_dir):
    flights = {row["record_id"]: row for row in read_table_rows(data_dir, "flights")}
    strata = defaultdict(list)
    for record_id, row in sorted(flights.items()):
        strata[row["source_year"], row["airline"]].append(record_id)
    sample = sample_flights_by_airline(spark, data_dir).collect()
    sizes = Counter((row.source_year, row.airline) for row in sample)
    assert sizes == {
        stratum: math.ceil(len(ids) / 100) for stratum, ids in strata.items()
    }
    offsets = []
    for row in sample:
        ids = strata[row.source_year, row.airline]
        assert row.asDict() == flights.pop(row.record_id) | {"stratum_rows": len(ids)}
        offsets.append((ids.index(row.record_id) + 0.5) / len(ids) - 0.5)
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))

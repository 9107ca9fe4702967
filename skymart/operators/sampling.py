"""Exact-size stratified sampling and frequent value combinations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions.draws import DEFAULT_SEED, SeededRandom
from skymart.functions.numbers import integer_divide
from skymart.operators.materialize import broadcast_if_small, materialize
from skymart.operators.ordering import preceding_rows_window


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    id_column: str,
    one_in: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ceil(n / one_in) rows from each stratum of n rows, adding n as `stratum_rows`.

    Each row gets a random sort key derived from its unique id, and the lowest keys in each stratum
    are selected. To avoid sorting the stratum, keys are bucketed into three bands: well below, near
    and well above the expected threshold. The band counts determine which bands are accepted or
    rejected in full. Only the band containing the threshold is ranked, and its size grows with the
    square root of the sample size (Meng, "Scalable Simple Random Sampling and Stratified Sampling",
    2013).
    """
    keyed = rows.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_ticket": SeededRandom(F.col(id_column), seed).fraction("sample"),
        }
    )
    sizes = keyed.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    quotas = sizes.select(
        F.struct(*strata).alias("_stratum"),
        "stratum_rows",
        integer_divide(F.col("stratum_rows") + (one_in - 1), one_in).alias("_quota"),
    )
    banded = keyed.join(broadcast_if_small(quotas), "_stratum").withColumn(
        "_band", _band()
    )

    band_keys = ["_stratum", "_band"]
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(preceding_rows_window("_band", within=("_stratum",)))
    )
    band_quotas = (
        banded.groupBy(*band_keys, "_quota")
        .agg(F.count("*").alias("_rows"))
        .select(*band_keys, "_rows", (F.col("_quota") - preceding_count).alias("_room"))
        .filter(F.col("_room") > 0)
    )
    # In a fully accepted band, each row gets its own window partition and therefore ranks first.
    partition_salt = F.when(F.col("_rows") <= F.col("_room"), F.col(id_column))
    rank = F.row_number().over(
        Window.partitionBy(*band_keys, partition_salt).orderBy("_ticket", id_column)
    )
    return (
        banded.join(broadcast_if_small(band_quotas), band_keys)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= F.col("_room"))
        .select(*rows.columns, "stratum_rows")
    )


def _band() -> Column:
    """Return 0, 1 or 2 for keys below, within or above a six-sigma band around the expected threshold."""
    deviation = F.col("_ticket") * F.col("stratum_rows") - F.col("_quota")
    margin = 6 * F.sqrt("_quota") + 20
    return F.when(deviation < -margin, 0).when(deviation <= margin, 1).otherwise(2)


def frequent_combinations(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return value combinations that make up at least `min_share` of the rows, with their `count`.

    Rows with a null in any of `columns` are excluded, including from the total. Counts are exact:
    partial aggregation leaves one row per combination and task, which an approximate sketch would
    barely improve on.
    """
    counts = materialize(rows.dropna(subset=list(columns)).groupBy(*columns).count())
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") / total >= min_share)

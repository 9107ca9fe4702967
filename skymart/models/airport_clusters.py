"""K-means clustering of airports by traffic, departure delay and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.draws import DEFAULT_SEED
from skymart.operators.materialize import materialize
from skymart.warehouse.totals import cancellation_rate, aggregate_facts

_AIRPORT_KEY = "origin_airport_key"

# Initial centroids are sampled per partition, so a seed is reproducible only with fixed partitioning.
_NUM_PARTITIONS = 4
_MAX_INITIALISATIONS = 10


def airport_clusters(
    facts: DataFrame,
    num_clusters: int = 5,
    flight_threshold: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on standardised features of origins with more than `flight_threshold` flights.

    No cluster is empty, provided there are at least `num_clusters` distinct feature vectors.
    """
    mean_delay = F.col("departure_minutes") / F.col("departures_measured")
    airports = materialize(
        aggregate_facts(facts, _AIRPORT_KEY)
        .filter(
            (F.col("flights") > flight_threshold) & (F.col("departures_measured") > 0)
        )
        .select(
            _AIRPORT_KEY, "flights", mean_delay.alias("mean_delay"), cancellation_rate()
        )
    )
    features = [F.log("flights"), F.col("mean_delay"), F.col("cancellation_rate")]
    num_distinct_points, *feature_stats = airports.agg(
        F.count_distinct(*features),
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) == F.max(x)) for x in features),
    ).first()
    k = min(num_clusters, num_distinct_points)
    if k < 2:
        return airports.withColumn("cluster", F.lit(0))

    scaled_features = [
        _standardise(x, *stats)
        for x, stats in zip(features, feature_stats, strict=True)
    ]
    features_df = airports.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    training_df = features_df.repartition(
        _NUM_PARTITIONS, _AIRPORT_KEY
    ).sortWithinPartitions(_AIRPORT_KEY)
    for attempt in range(_MAX_INITIALISATIONS):
        k_means = KMeans(k=k, seed=seed + attempt, maxIter=100, predictionCol="cluster")
        model = k_means.fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"{_MAX_INITIALISATIONS} starts of k-means each left a cluster empty."
    )


def _standardise(
    value: Column, mean: float, stddev: float, is_constant: bool
) -> Column:
    return F.lit(0.0) if is_constant else (value - mean) / stddev

"""Linear regression of arrival delay on departure delay and distance.

Least squares needs only means and covariances, which Spark aggregates in one pass with a fixed
amount of state per airline. The normal equations are then solved with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.labels import is_flag_set
from skymart.schemas import DOUBLE, TEXT, layout
from skymart.sources.tables import ParquetTable

_REGRESSION_COLUMNS = ("departure_delay", "distance", "arrival_delay")
_COEFFICIENT_COLUMNS = ("intercept", "per_departure_minute", "per_mile")
_MODEL_COLUMNS = (
    *_COEFFICIENT_COLUMNS,
    "shortest",
    "longest",
    "line_intercept",
    "line_slope",
)

# Predictors are treated as collinear if 1 - r^2 is below this, i.e. zero up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_delay_regression(flights: DataFrame, count_threshold: int = 50) -> DataFrame:
    """Fit a least-squares regression per airline with more than `count_threshold` complete rows.

    The coefficients and RMSE are null when the solution is not unique, for example when all of an
    airline's flights have the same distance.
    """
    moments = (
        flights.dropna(subset=_REGRESSION_COLUMNS)
        .groupBy("airline_key")
        .agg(*_moment_aggregates())
    )
    fitted = _solve_least_squares(moments.filter(F.col("flights") > count_threshold))
    return fitted.select("airline_key", "flights", *_COEFFICIENT_COLUMNS, "rmse")


class ArrivalDelayModel:
    """A persisted model that predicts the arrival delay of a flight that has just departed.

    The model has one row per airline with enough flights, plus a global row with a null airline.
    Each row holds a multiple regression on departure delay and distance, valid within the training
    distance range, and a simple regression on departure delay alone. Scoring uses the most specific
    of those four that applies, and falls back to 0 if the model had no training data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = layout(airline=TEXT, **dict.fromkeys(_MODEL_COLUMNS, DOUBLE))
        self.table = ParquetTable(spark, path, schema)

    def train(self, flights: DataFrame, min_flights: int = 500) -> None:
        """Fit and save the model. An airline needs `min_flights` to get its own coefficients."""
        slope = F.zeroifnull(F.regr_slope("arrival_delay", "departure_delay"))
        moments = (
            _filter_departed(flights)
            .dropna(subset="arrival_delay")
            .rollup("airline")
            .agg(
                (F.grouping("airline") == 1).alias("overall"),
                slope.alias("line_slope"),
                (F.avg("arrival_delay") - slope * F.avg("departure_delay")).alias(
                    "line_intercept"
                ),
                F.min("distance").cast("double").alias("shortest"),
                F.max("distance").cast("double").alias("longest"),
                *_moment_aggregates(),
            )
        )
        is_large = F.col("flights") >= min_flights
        fits = _solve_least_squares(
            moments.filter(F.col("overall") | (is_large & F.col("airline").isNotNull()))
        )
        self.table.overwrite(
            fits.withColumn("intercept", F.when(is_large, F.col("intercept")))
        )

    def score(self, flights: DataFrame) -> DataFrame:
        """Return the departed flights with a `predicted_delay` column from the saved model."""
        fits = self.table.read().select(
            "airline", F.struct(*_MODEL_COLUMNS).alias("fit")
        )
        global_fit = fits.filter(F.col("airline").isNull()).select("fit").scalar()
        prediction = F.coalesce(
            _predict(F.col("fit")), _predict(F.col("overall")), F.lit(0.0)
        )
        return (
            _filter_departed(flights)
            .join(fits, "airline", "left")
            .withColumn("overall", global_fit)
            .select(*flights.columns, prediction.alias("predicted_delay"))
        )


def _filter_departed(flights: DataFrame) -> DataFrame:
    return flights.filter(
        ~is_flag_set(F.col("cancelled")) & F.col("departure_delay").isNotNull()
    )


def _predict(fit: Column) -> Column:
    delay = F.col("departure_delay")
    distance = F.col("distance")
    prediction = (
        fit["intercept"]
        + fit["per_departure_minute"] * delay
        + fit["per_mile"] * distance
    )
    fallback = fit["line_intercept"] + fit["line_slope"] * delay
    return F.coalesce(
        F.when(distance.between(fit["shortest"], fit["longest"]), prediction), fallback
    )


def _moment_aggregates() -> list[Column]:
    """Build count, mean and covariance aggregates over rows with no null regression column.

    The aliases use x for departure delay, z for distance and y for arrival delay.
    """
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _REGRESSION_COLUMNS)
    )
    aliases = zip("xzy", _REGRESSION_COLUMNS, strict=True)
    values = {alias: F.when(is_complete, F.col(name)) for alias, name in aliases}
    pairs = ("xx", "zz", "yy", "xz", "xy", "zy")
    return [
        F.count_if(is_complete).alias("flights"),
        *(F.avg(value).alias(alias) for alias, value in values.items()),
        *(F.covar_pop(values[a], values[b]).alias(a + b) for a, b in pairs),
    ]


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    determinant = F.expr("xx * zz - xz * xz")
    is_full_rank = determinant > F.expr("xx * zz") * _COLLINEARITY_TOLERANCE
    residual_variance = F.expr("yy - per_departure_minute * xy - per_mile * zy")
    return (
        moments.withColumn("determinant", F.when(is_full_rank, determinant))
        .withColumn("per_departure_minute", F.expr("(xy * zz - zy * xz) / determinant"))
        .withColumn("per_mile", F.expr("(zy * xx - xy * xz) / determinant"))
        .withColumn("intercept", F.expr("y - per_departure_minute * x - per_mile * z"))
        .withColumn(
            "rmse",
            F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)),
        )
    )

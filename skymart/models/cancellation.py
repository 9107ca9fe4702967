"""Predict a flight's cancellation probability from features known before departure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.labels import normalise_flag
from skymart.operators.materialize import materialize
from skymart.schemas import DOUBLE, TEXT, layout
from skymart.sources.tables import ParquetTable

_BASE_FACTOR = "base"

# Factors in fitting order, each with its prior strength as a pseudo-count of cancellations.
# A single storm can skew a month or an airport, so those factors get stronger priors.
_FACTOR_PRIORS = {"airline": 3, "month": 30, "origin_airport": 30}


class CancellationModel:
    """A persisted additive log-odds model: an intercept plus one effect per factor level.

    Flights are scanned once and aggregated to counts per combination of levels. Each factor is then
    fitted to the residual of the previous ones, using the ratio of observed to expected
    cancellations, shrunk toward 1. A null or unseen level has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(
            spark, path, layout(factor=TEXT, level=TEXT, effect=DOUBLE)
        )

    def train(self, flights: DataFrame) -> None:
        """Fit and save the model. With no labelled flights, the model predicts 0.5."""
        counts = materialize(
            flights.dropna(subset="cancelled")
            .groupBy(*_FACTOR_PRIORS)
            .agg(
                F.count("*").alias("flights"),
                F.sum(normalise_flag(F.col("cancelled"))).alias("lost"),
            )
        )
        total = F.zeroifnull(F.sum("flights"))
        observed = F.zeroifnull(F.sum("lost"))
        expected = F.sum(F.col("flights") * F.col("probability"))

        def log_odds(cancellations: Column, prior: float) -> Column:
            return F.log((cancellations + prior) / (total - cancellations + prior))

        effects = counts.agg(F.lit(_BASE_FACTOR), F.lit(""), log_odds(observed, 0.5))
        effects = effects.toDF(*self.table.schema.names)
        fitted_factors = []
        for factor, prior in _FACTOR_PRIORS.items():
            level_effects = (
                _with_probability(counts.dropna(subset=factor), effects, fitted_factors)
                .groupBy(F.lit(factor), F.col(factor).cast("string"))
                .agg(log_odds(observed, prior) - log_odds(expected, prior))
            )
            effects = materialize(effects.union(level_effects))
            fitted_factors.append(factor)
        self.table.overwrite(effects)

    def score(self, flights: DataFrame) -> DataFrame:
        """Return the flights with a cancellation `probability` column from the saved model."""
        return _with_probability(flights, self.table.read(), list(_FACTOR_PRIORS))


def _with_probability(
    rows: DataFrame, effects: DataFrame, factors: list[str]
) -> DataFrame:
    log_odds = effects.filter(F.col("factor") == _BASE_FACTOR).select("effect").scalar()
    scored = rows
    for factor in factors:
        level_column = f"{factor}_level"
        effect_column = f"{factor}_effect"
        level_effects = effects.filter(F.col("factor") == factor).select(
            "level", "effect"
        )
        join_condition = F.col(factor).cast("string") == F.col(level_column)
        scored = scored.join(
            level_effects.toDF(level_column, effect_column), join_condition, "left"
        )
        log_odds += F.zeroifnull(effect_column)
    return scored.select(
        *rows.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )

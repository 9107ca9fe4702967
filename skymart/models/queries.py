"""Run the models on a data directory. Trained models are saved to the shared scratch directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.draws import DEFAULT_SEED
from skymart.functions.labels import normalise_flag
from skymart.models.airport_clusters import airport_clusters
from skymart.models.arrival_delay import ArrivalDelayModel, fit_delay_regression
from skymart.models.cancellation import CancellationModel
from skymart.models.traffic_forecast import forecast_departures
from skymart.session import new_scratch_path
from skymart.sources.tables import read_table
from skymart.warehouse.star import Star


def fit_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance for each airline."""
    return fit_delay_regression(Star.read(spark, data_dir).flown)


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, from_year: int = 2023
) -> DataFrame:
    """Train on source years before `from_year` and predict arrival delays for the rest."""
    flights = read_table(spark, data_dir, "flights")
    model = ArrivalDelayModel(spark, new_scratch_path(spark, "arrival-delay-model"))
    model.train(flights.filter(F.col("source_year") < from_year))
    scored = model.score(flights.filter(F.col("source_year") >= from_year))
    return scored.select("record_id", "arrival_delay", "predicted_delay")


def predict_cancellation(
    spark: SparkSession, data_dir: str, from_year: int = 2023
) -> DataFrame:
    """Train on source years before `from_year` and predict cancellations for the rest."""
    flights = read_table(spark, data_dir, "flights").dropna(subset="cancelled")
    model = CancellationModel(spark, new_scratch_path(spark, "cancellation-model"))
    model.train(flights.filter(F.col("source_year") < from_year))
    scored = model.score(flights.filter(F.col("source_year") >= from_year))
    return scored.select(
        "record_id", normalise_flag(F.col("cancelled")).alias("label"), "probability"
    )


def cluster_airports(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group airports into five clusters by traffic, departure delay and cancellation rate."""
    return airport_clusters(Star.read(spark, data_dir).facts, seed=seed)


def forecast_airport_traffic(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime.date = datetime.date(2023, 12, 1),
) -> DataFrame:
    """Forecast each airport's daily departures four weeks ahead, alongside the actual counts."""
    return forecast_departures(read_table(spark, data_dir, "flights"), cut_off)

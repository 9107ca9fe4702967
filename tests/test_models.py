"""Tests comparing the models with NumPy references and with simple baselines on held-out data."""

import datetime

import numpy as np
import pandas as pd
import pytest

from skymart.models import queries
from skymart.models.airport_clusters import airport_clusters
from skymart.models.arrival_delay import ArrivalDelayModel, fit_delay_regression
from skymart.models.cancellation import CancellationModel
from skymart.models.traffic_forecast import forecast_departures
from skymart.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_flights,
    make_df,
    collect_sorted,
)

CUT_OFF = datetime.date(2023, 12, 1)
DEPARTED_FILTER = "coalesce(cancelled, 0) = 0 AND departure_delay IS NOT NULL"


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def log_loss(label, probability) -> float:
    return float(-np.mean(np.log(np.where(label == 1, probability, 1 - probability))))


def roc_auc(label, score) -> float:
    positives = label.sum()
    rank_sum = score.rank()[label == 1].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(label) - positives))


def test_delay_recovery_matches_numpy_least_squares(spark, data_dir):
    airlines = connect_duckdb(data_dir).sql("""
        SELECT airline_key, list([1, departure_delay, distance, arrival_delay]::DOUBLE[])
        FROM fact_flight
        WHERE cancelled_flag = 0 AND COLUMNS('_delay|distance') IS NOT NULL
        GROUP BY 1 HAVING count(*) > 50
        """)
    expected = []
    for key, values in airlines.fetchall():
        features = np.array(values)[:, :3]
        target = np.array(values)[:, 3]
        coefficients = np.linalg.lstsq(features, target)[0]
        expected.append(
            (
                key,
                len(target),
                *coefficients.tolist(),
                rmse(features @ coefficients - target),
            )
        )
    assert_same_rows(
        queries.fit_delay_recovery(spark, data_dir).collect(), expected, 1e-7
    )


def test_delay_recovery_is_null_for_collinear_features(spark):
    distance_fns = {1: lambda x: 700, 2: lambda x: 3 * x + 11, 3: lambda x: x * x}
    rows = [
        (key, x, distance_fn(x), 5 + 2 * x)
        for key, distance_fn in distance_fns.items()
        for x in range(51)
    ]
    rows += [(4, x, x * x, x) for x in range(50)]
    schema = "airline_key long, departure_delay int, distance int, arrival_delay int"
    facts = make_df(spark, schema, rows)
    expected = [(1, 51, *[None] * 4), (2, 51, *[None] * 4), (3, 51, 5.0, 2.0, 0.0, 0.0)]
    assert_same_rows(fit_delay_regression(facts).collect(), expected, 1e-6)


def test_every_departed_flight_gets_a_finite_prediction(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        f"SELECT record_id, arrival_delay FROM flights WHERE source_year >= 2023 AND {DEPARTED_FILTER}"
    )
    scored = queries.predict_arrival_delay(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in scored], expected.fetchall())
    assert all(np.isfinite(row.predicted_delay) for row in scored)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_arrival_delay_model_beats_linear_baseline_on_holdout(spark, folders, size):
    labelled_query = (
        f"FROM flights WHERE {DEPARTED_FILTER} AND arrival_delay IS NOT NULL"
    )
    flights = connect_duckdb(folders[size]).sql(labelled_query).df()
    flights = flights.astype({"arrival_delay": float, "departure_delay": float})
    train = flights[flights.source_year < 2023]
    coefficients = np.polyfit(train.departure_delay, train.arrival_delay, 1)
    scored = (
        queries.predict_arrival_delay(spark, folders[size])
        .drop("arrival_delay")
        .toPandas()
    )
    holdout = flights.merge(scored, on="record_id")
    baseline_rmse = rmse(
        np.polyval(coefficients, holdout.departure_delay) - holdout.arrival_delay
    )
    assert rmse(holdout.predicted_delay - holdout.arrival_delay) < baseline_rmse


def test_arrival_delay_model_handles_unseen_or_null_features_and_ignores_label(
    spark, tmp_path
):
    training_rows = [
        {"departure_delay": x, "distance": x % 7, "arrival_delay": 2 * x + 1}
        for x in range(600)
    ]
    ArrivalDelayModel(spark, str(tmp_path)).train(make_flights(spark, training_rows))
    edge_cases = [
        {},
        {"airline": "NEW"},
        {"airline": None, "distance": None},
        {"arrival_delay": 999},
    ]
    reloaded_model = ArrivalDelayModel(spark, str(tmp_path))
    predictions = collect_sorted(
        reloaded_model.score(make_flights(spark, edge_cases)), "predicted_delay"
    )
    assert_same_rows(predictions, [(15.0,)] * 4)


def test_every_labelled_flight_gets_a_probability(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        "SELECT record_id, (cancelled <> 0)::INTEGER FROM flights"
        " WHERE source_year >= 2023 AND cancelled IS NOT NULL"
    )
    scored = queries.predict_cancellation(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in scored], expected.fetchall())
    assert all(0 < row.probability < 1 for row in scored)


def test_cancellation_model_beats_base_rates_on_holdout(spark, folders):
    flights = (
        connect_duckdb(folders["medium"])
        .sql("FROM flights WHERE cancelled IS NOT NULL")
        .df()
    )
    train = flights[flights.source_year < 2023]
    train_label = (train.cancelled != 0).astype(float)
    scored = queries.predict_cancellation(spark, folders["medium"]).toPandas()
    holdout = flights.merge(scored, on="record_id")
    airline_rate = holdout.airline.map(
        train_label.groupby(train.airline).mean()
    ).fillna(train_label.mean())
    label = holdout.label
    assert log_loss(label, holdout.probability) < log_loss(label, train_label.mean())
    assert roc_auc(label, holdout.probability) > roc_auc(label, airline_rate)


def test_cancellation_model_uses_only_pre_departure_features(spark, folders, tmp_path):
    CancellationModel(spark, str(tmp_path)).train(
        read_table(spark, folders["small"], "flights")
    )
    features_df = make_flights(spark, [{}]).select("month", "airline", "origin_airport")
    assert (
        0
        < CancellationModel(spark, str(tmp_path)).score(features_df).first().probability
        < 0.1
    )


@pytest.mark.parametrize(
    ("model_type", "neutral"), [(ArrivalDelayModel, 0), (CancellationModel, 0.5)]
)
def test_models_trained_on_empty_input_predict_neutral_value(
    spark, tmp_path, model_type, neutral
):
    model = model_type(spark, str(tmp_path))
    model.train(make_flights(spark, []))
    assert model.score(make_flights(spark, [{}])).first()[-1] == neutral


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT
            origin_airport_key, count(*), avg(departure_delay),
            avg(100 * (cancelled_flag <> 0)::INT)
        FROM fact_flight GROUP BY 1 HAVING count(*) > 50 AND count(departure_delay) > 0
        """)
    airports = queries.cluster_airports(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in airports], expected.fetchall())
    clusters = np.array([row.cluster for row in airports])
    assert set(clusters) == set(range(min(5, len(airports))))
    if airports:
        points = pd.DataFrame([(np.log(row.flights), *row[2:4]) for row in airports])
        points = (points - points.mean()) / points.std(ddof=0)
        centroids = points.groupby(clusters).mean().to_numpy()
        nearest = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert (nearest == clusters).all()


def test_clusters_are_independent_of_partitioning(spark, folders):
    facts = read_table(spark, folders["medium"], "fact_flight")
    assert collect_sorted(airport_clusters(facts)) == collect_sorted(
        airport_clusters(facts.repartition(11))
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_airports_with_identical_features_share_a_cluster(spark, kinds):
    facts = spark.range(20 * 60).selectExpr(
        "id % 20 AS origin_airport_key",
        f"int(pow(30, id % 20 % {kinds})) AS departure_delay",
        *(f"0 AS {name}" for name in ("cancelled_flag", "distance", "arrival_delay")),
    )
    pairs = set(collect_sorted(airport_clusters(facts), "cluster", "mean_delay"))
    assert sorted(cluster for cluster, _ in pairs) == list(range(kinds))


def expected_forecast_days(data_dir) -> list[tuple]:
    """Return actual departures and the trailing 28-day mean for each airport and forecast day."""
    query = """
        WITH days AS (
            SELECT origin_airport, TRY(make_date(year, month, day)) - $cut_off AS ahead FROM flights
        ),
        active AS (
            SELECT origin_airport, count(*) / 28 AS mean, unnest(range(28)) AS ahead
            FROM days
            WHERE ahead BETWEEN -28 AND -1 AND origin_airport IS NOT NULL
            GROUP BY origin_airport
        )
        SELECT origin_airport, $cut_off + ahead::INTEGER, count(days.ahead) AS actual, mean
        FROM active LEFT JOIN days USING (origin_airport, ahead)
        GROUP BY ALL
    """
    return connect_duckdb(data_dir).execute(query, {"cut_off": CUT_OFF}).fetchall()


def test_forecast_covers_four_weeks_per_active_airport(spark, data_dir):
    forecasts = queries.forecast_airport_traffic(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecasts],
        [row[:3] for row in expected_forecast_days(data_dir)],
    )
    assert all(0 <= row.forecast < np.inf for row in forecasts)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_forecast_is_no_worse_than_trailing_mean_baseline(spark, folders, size):
    forecasts = queries.forecast_airport_traffic(spark, folders[size]).collect()
    baseline_rmse = rmse(
        [actual - mean for *_, actual, mean in expected_forecast_days(folders[size])]
    )
    assert (
        rmse([row.actual - row.forecast for row in forecasts]) <= 1.01 * baseline_rmse
    )


def test_forecast_does_not_leak_future_data(spark, folders):
    flights = read_table(spark, folders["small"], "flights")
    history = flights.where("year * 100 + month < 202312")
    with_future, without_future = (
        forecast_departures(df, CUT_OFF) for df in (flights, history)
    )
    assert collect_sorted(with_future.drop("actual")) == collect_sorted(
        without_future.drop("actual")
    )

"""Evaluate models on held-out data and check for data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from roadtick.model import LINK_STATS_SCHEMA, ROAD_NODE_SCHEMA
from roadtick.models import forecasts
from roadtick.models.incidents import detect_incidents
from roadtick.models.link_behaviour import cluster_by_speed
from roadtick.models.regression import fit_linear
from roadtick.plans import models
from roadtick.sources.tables import read_tables
from tests.builders import make_positions, road_links
from tests.compare import assert_rows, collect_rows, collect_sql_rows


def test_linear_regression_handles_collinear_and_constant_features(spark):
    df = (
        spark.range(200)
        .selectExpr("id % 7 AS a", "id % 11 AS b")
        .selectExpr("*", "3 * a - 2 * b + 5 AS y")
    )
    prediction = fit_linear(df, ["a", "b", "2 * a", "0.1", "0"], "y", ridge=1e-9)
    assert df.select(F.max(F.abs(prediction - col("y")))).first()[0] < 1e-6
    assert df.select(fit_linear(df.where("false"), ["a"], "y")).first()[0] is None


def test_speed_forecast_outperforms_persistence_baseline(spark, data_dir):
    expected = collect_sql_rows(
        data_dir,
        """WITH speeds AS (SELECT link, minute, sum(speed_sum) / sum(speed_n) AS speed FROM partials GROUP BY ALL)
           SELECT link, now.minute, now.speed, earlier.speed
           FROM speeds AS now JOIN speeds AS earlier USING (link) JOIN road_links USING (link)
           WHERE now.minute >= 20 AND earlier.minute = now.minute - 1 AND now.speed + earlier.speed IS NOT NULL""",
    )
    result_rows = collect_rows(models.link_speed_forecast(spark, data_dir))
    assert_rows([row[:4] for row in result_rows], expected)
    actual, previous, predicted = np.array([row[2:] for row in result_rows]).T
    assert np.linalg.norm(predicted - actual) < 0.95 * np.linalg.norm(previous - actual)


def test_speed_forecast_has_no_target_leakage(spark, sample_dir):
    stats_df, links_df = read_tables(
        spark, sample_dir, "stored_link_stats", "road_links"
    )
    perturbed_df = stats_df.withColumn(
        "speed_sum", expr("if(time >= 25 * 60, speed_sum * 3, speed_sum)")
    )
    before_df, after_df = (
        forecasts.forecast_link_speeds(df, links_df, 20)
        .where("minute <= 25")
        .drop("actual_speed")
        for df in (stats_df, perturbed_df)
    )
    assert_rows(after_df, collect_rows(before_df))


def test_predicts_positive_time_for_every_holdout_trip(spark, data_dir):
    holdout_sql = "SELECT name, depart_t, travel_seconds FROM trips WHERE depart_t >= 900 AND travel_seconds IS NOT NULL"
    result_rows = collect_rows(models.trip_time_prediction(spark, data_dir))
    assert_rows(
        [row[:3] for row in result_rows], collect_sql_rows(data_dir, holdout_sql)
    )
    assert result_rows and all(0 < row[3] < np.inf for row in result_rows)


def test_trip_time_prediction_outperforms_mean_baseline_without_leakage(
    spark, sample_dir
):
    [(training_mean,)] = collect_sql_rows(
        sample_dir, "SELECT avg(travel_seconds) FROM trips WHERE depart_t < 900"
    )
    trips = models.trip_time_prediction(spark, sample_dir).toPandas()
    error, baseline_error = (
        abs(pred - trips.actual_seconds)
        for pred in (trips.predicted_seconds, training_mean)
    )
    assert error.mean() < 0.5 * baseline_error.mean()

    export_df, links_df = read_tables(spark, sample_dir, "trajectories", "road_links")
    is_holdout_arrival = col("name").isin(list(trips.name)) & (
        col("link") == "trip_end"
    )
    delayed_df = export_df.withColumn(
        "t", col("t") + when(is_holdout_arrival, 500).otherwise(0)
    )
    predictions_df = forecasts.predict_trip_times(delayed_df, links_df, 900).select(
        "name", "predicted_seconds"
    )
    assert_rows(predictions_df, zip(trips.name, trips.predicted_seconds))


def test_speed_clusters_are_a_k_means_solution(spark, data_dir):
    result_rows = collect_rows(models.link_speed_clusters(spark, data_dir))
    speeds = collect_sql_rows(
        data_dir,
        "SELECT link, list(speed) FROM observations WHERE speed >= 0 GROUP BY link HAVING count(*) >= 20",
    )
    bin_edges = [0, 5, 10, 15, 20, np.inf]
    expected_profiles = [
        (link, (np.histogram(values, bin_edges)[0] / len(values)).tolist())
        for link, values in speeds
    ]
    assert_rows([row[:2] for row in result_rows], expected_profiles)

    profiles = np.array([row[1] for row in result_rows])
    clusters = np.array([row[2] for row in result_rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "speeds", [[1.0], [1.0, 1.0, 30.0], [1.0] * 30 + [7.0, 12.0, 30.0]]
)
def test_assigns_one_cluster_per_profile_with_at_most_k_distinct_profiles(
    spark, speeds
):
    positions_df = make_positions(
        spark, [("a", 0, f"L{i}", 0.0, speed) for i, speed in enumerate(speeds)] * 20
    )
    result_rows = collect_rows(cluster_by_speed(positions_df))
    assert len(
        {(tuple(profile), cluster) for _, profile, cluster in result_rows}
    ) == len(set(speeds))
    assert {cluster for _, _, cluster in result_rows} == set(range(len(set(speeds))))


def test_clustering_raises_when_not_converged(spark):
    positions_df = make_positions(
        spark,
        [
            ("a", 0, f"L{i}", 0.0, float(i * j % 23))
            for i in range(23)
            for j in range(20)
        ],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_by_speed(positions_df, max_steps=1)


def test_incident_detection_ignores_slow_baselines_signal_cycles_and_transient_drops(
    spark,
):
    rng = random.Random(0)
    speed_profiles = {f"plain{i}": lambda minute: 16 for i in range(6)}
    speed_profiles |= {
        f"signalled{i}": lambda minute: 4 if minute % 6 >= 4 else 16 for i in range(4)
    }
    speed_profiles["always slow"] = lambda minute: 4
    speed_profiles["blip"] = lambda minute: 2 if minute == 7 else 16
    speed_profiles["blocked"] = lambda minute: 2 if 12 <= minute <= 16 else 16
    speed_profiles["thin"] = lambda minute: 2 if minute >= 2 else 16

    stats = [
        (0, link, 60 * minute, 20, None, 20 * rng.gauss(speed_fn(minute), 0.5), 20)
        for link, speed_fn in speed_profiles.items()
        for minute in range(5 if link == "thin" else 30)
    ]
    links_df = road_links(
        spark, [(link, f"{link} start", f"{link} end") for link in speed_profiles]
    ).fillna({"signal_group": 0})
    nodes_df = spark.createDataFrame(
        [(f"signalled{i} end", 0.0, 0.0, [240, 120]) for i in range(4)],
        ROAD_NODE_SCHEMA,
    )
    incidents_df = detect_incidents(
        spark.createDataFrame(stats, LINK_STATS_SCHEMA), links_df, nodes_df
    )
    assert_rows(
        incidents_df.select("link", "start_minute", "end_minute"),
        [("blocked", 12, 16), ("thin", 2, 4)],
    )


def test_incidents_are_rare_and_severe(spark, sample_dir):
    [(n_link_minutes,)] = collect_sql_rows(
        sample_dir, "SELECT count(DISTINCT (link, minute)) FROM partials"
    )
    incidents = models.incident_detection(spark, sample_dir).toPandas()
    assert (
        0
        < (incidents.end_minute - incidents.start_minute + 1).sum()
        < 0.1 * n_link_minutes
    )
    assert (incidents.speed < incidents.expected_speed / 2).all()

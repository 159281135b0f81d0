"""Tests for the fare, train type, pair yield and station clustering models, including holdout evaluation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql.functions import col, when

from tests.builders import make_station_rows, ride, collect_sorted_rows
from tests.comparing import as_tuples, run_sql
from trackloom.models.fare import learn_fares
from trackloom.models.holdout import is_test_pair, is_test_train
from trackloom.models.pair_yield import (
    learn_pair_yield,
    build_pair_features,
    score_pairs,
)
from trackloom.models.station_clusters import (
    cluster_means_dataset,
    cluster_stations,
    build_departure_profiles,
)
from trackloom.models.store import ModelStore
from trackloom.models.train_type import learn_train_types, build_train_features
from trackloom.queries.sql import render_sql
from trackloom.schemas import PAIR_KEY, SERVICE_PAIR_KEY
from trackloom.sources.tables import read_table


@pytest.fixture
def store(spark, folder) -> ModelStore:
    return ModelStore(spark, folder)


@pytest.fixture
def service_rows(spark, sample_dir):
    return read_table(spark, sample_dir, "service_rows")


def test_fare_model_beats_median_baseline_and_scores_new_pairs(
    spark, service_rows, store
):
    pairs_pdf = learn_fares(service_rows, store).toPandas()
    test_pdf, training_pdf = (
        pairs_pdf[(pairs_pdf.is_test == is_test) & pairs_pdf.fare.notna()]
        for is_test in (True, False)
    )
    mae = (test_pdf.fare - test_pdf.predicted_fare).abs().mean()
    assert mae < 0.4 * (test_pdf.fare - training_pdf.fare.median()).abs().mean()
    assert (pairs_pdf.predicted_fare > 0).all() and np.isfinite(
        pairs_pdf.predicted_fare
    ).all()
    assert (
        pairs_pdf.is_test
        == ((pairs_pdf.start_station_id + pairs_pdf.end_station_id) % 5 == 0)
    ).all()
    assert store.quality()["mean_absolute_error"] == pytest.approx(mae)

    new_pairs_df = spark.createDataFrame([(10.0,), (100.0,)], "distance_km double")
    (_, short_trip_fare), (_, long_trip_fare) = collect_sorted_rows(
        store.load(IsotonicRegressionModel).transform(new_pairs_df)
    )
    assert 0 < short_trip_fare < long_trip_fare


def test_fare_model_does_not_leak_test_prices(service_rows, store):
    altered_price = when(is_test_pair(SERVICE_PAIR_KEY), 9999.0).otherwise(
        col("price_3rd_rs")
    )
    original, altered = (
        collect_sorted_rows(learn_fares(df, store), *SERVICE_PAIR_KEY, "predicted_fare")
        for df in (service_rows, service_rows.withColumn("price_3rd_rs", altered_price))
    )
    assert original == altered


def test_fare_model_uses_first_valid_distance_and_handles_no_training_fares(
    table, store
):
    observations = [(0.0, 5.0), (7.0, math.nan), (8.0, 6.0)]
    rows = [
        ride(1, 2, total_distance_km=km, price_3rd_rs=fare) for km, fare in observations
    ]
    assert collect_sorted_rows(learn_fares(table("service_rows", *rows), store)) == [
        (1, 2, 7.0, None, False, 7.0)
    ]
    with pytest.raises(FileNotFoundError):
        store.quality()


def test_single_training_fare_yields_positive_predictions(table, store):
    rows = [
        ride(1, 2, total_distance_km=9.0, price_3rd_rs=40.0),
        ride(1, 4, total_distance_km=1e300),
    ]
    assert collect_sorted_rows(
        learn_fares(table("service_rows", *rows), store), "predicted_fare"
    ) == [40.0, 40.0]


def test_train_type_model_beats_majority_class_baseline_and_scores_new_trains(
    service_rows, table, store
):
    trains_pdf = learn_train_types(service_rows, store).toPandas()
    test_pdf, training_pdf = (
        trains_pdf[(trains_pdf.is_test == is_test) & trains_pdf.known_type.notna()]
        for is_test in (True, False)
    )
    accuracy = (test_pdf.known_type == test_pdf.predicted_type).mean()
    baseline = (test_pdf.known_type == training_pdf.known_type.mode()[0]).mean()
    assert accuracy > baseline + 0.2
    assert set(trains_pdf.predicted_type) <= set(training_pdf.known_type)
    expected_metrics = {
        "n_test": len(test_pdf),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert store.quality() == pytest.approx(expected_metrics)

    new_features_df = build_train_features(table("service_rows", ride(1, 2)))
    assert store.load(PipelineModel).transform(
        new_features_df
    ).first().predicted_type in set(training_pdf.known_type)


def test_train_type_model_does_not_leak_test_labels(service_rows, store):
    altered_label = when(is_test_train(), "SLEEPER").otherwise(col("train_type"))
    original, altered = (
        collect_sorted_rows(learn_train_types(df, store), "train_no", "predicted_type")
        for df in (service_rows, service_rows.withColumn("train_type", altered_label))
    )
    assert original == altered


def test_known_type_is_most_frequent_label_and_single_class_training_succeeds(
    table, store
):
    labels = [
        ("01", "mixed"),
        ("1", "Mixed"),
        ("1", "COMMUTER"),
        ("5", "SPECIAL"),
        ("5", "commuter"),
        ("000", None),
    ]
    services_df = table(
        "service_rows",
        *(ride(1, 2, train_no, train_type=label) for train_no, label in labels),
    )
    expected = [
        ("0", None, True, "MIXED"),
        ("1", "MIXED", False, "MIXED"),
        ("5", "COMMUTER", True, "MIXED"),
    ]
    assert collect_sorted_rows(learn_train_types(services_df, store)) == expected


def test_pair_yield_model_ranks_served_pairs_first_and_saved_model_reproduces_scores(
    spark, sample_dir, store
):
    stations_df, log_df = (
        read_table(spark, sample_dir, name) for name in ("stations", "crawl_log")
    )
    scored_df = learn_pair_yield(stations_df, log_df, store)
    assert collect_sorted_rows(scored_df, *PAIR_KEY) == sorted(
        as_tuples(run_sql(render_sql("_planned_pairs"), sample_dir))
    )

    positive_scores = np.array(
        collect_sorted_rows(scored_df.where("is_test AND has_trains"), "score")
    )
    negative_scores = np.array(
        collect_sorted_rows(scored_df.where("is_test AND NOT has_trains"), "score")
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.8
    assert store.quality()["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert scored_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()

    features_from_training_log_df = build_pair_features(
        stations_df, log_df.where(~is_test_pair(PAIR_KEY))
    )
    rescored_df = score_pairs(
        store.load(LogisticRegressionModel), features_from_training_log_df
    )
    assert collect_sorted_rows(rescored_df, *PAIR_KEY, "score") == collect_sorted_rows(
        scored_df, *PAIR_KEY, "score"
    )


def test_pair_yield_labels_use_only_successful_fetches(table, store):
    log_df = table(
        "crawl_log",
        {"start_id": 1, "end_id": 4, "source": "net", "rows_written": 0},
        {"start_id": 1, "end_id": 4, "source": "cache-old", "rows_written": 3},
        {"start_id": 4, "end_id": 1, "source": "timeout", "rows_written": 0},
        {"start_id": 4, "end_id": 1, "source": "net", "rows_written": None},
    )
    scored_df = learn_pair_yield(
        table("stations", *make_station_rows(1, 4)), log_df, store
    )
    assert collect_sorted_rows(scored_df) == [
        (1, 4, True, True, 0.5),
        (4, 1, None, True, 0.5),
    ]


def test_departure_profiles_count_distinct_valid_times(table):
    times = [
        "00:00:00",
        "03:59:59",
        "04:00:00",
        "04:00:00",
        "20:00:00",
        "23:59:59",
        "24:00:00",
        None,
    ]
    rows = [ride(1, 2, leaves=time) for time in times] + [
        ride(2, 1, leaves=time) for time in times[1:]
    ]
    assert collect_sorted_rows(
        build_departure_profiles(table("service_rows", *rows))
    ) == [(1, 5, [0.4, 0.2, 0.0, 0.0, 0.0, 0.4])]


def test_clusters_explain_variance_and_centroids_are_saved(spark, service_rows, folder):
    stations_pdf = cluster_stations(service_rows, folder).toPandas()
    profiles = np.stack(stations_pdf.profile)
    centroids = dict(
        collect_sorted_rows(
            cluster_means_dataset(spark, folder).read(), "cluster", "profile"
        )
    )
    assert set(centroids) == set(stations_pdf.cluster) == set(range(5))
    for cluster, centroid in centroids.items():
        assert centroid == pytest.approx(
            profiles[stations_pdf.cluster == cluster].mean(axis=0)
        )
    within_cluster_sse = (
        (profiles - np.stack(stations_pdf.cluster.map(centroids))) ** 2
    ).sum()
    assert within_cluster_sse < 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_stations", [1, 3])
def test_identical_profiles_share_a_cluster_with_fewer_stations_than_clusters(
    table, folder, n_stations
):
    rows = [
        ride(station, 0, leaves=f"0{hour}:00:00")
        for station in range(n_stations)
        for hour in range(5)
    ]
    assert (
        collect_sorted_rows(
            cluster_stations(table("service_rows", *rows), folder), "cluster"
        )
        == [0] * n_stations
    )


def test_train_type_model_supports_high_cardinality_labels_up_to_max_types(
    spark, table, folder
):
    rows = [
        ride(1, 2, str(n), train_type=f"type {n // 8}", total_distance_km=n // 8 + 1.0)
        for n in range(130 * 8)
    ]
    store = ModelStore(spark, folder)
    learn_train_types(table("service_rows", *rows), store)
    assert len(store.load(PipelineModel).stages[-1].getLabels()) == 130
    with pytest.raises(ValueError, match="more than 129"):
        learn_train_types(table("service_rows", *rows), store, max_types=129)

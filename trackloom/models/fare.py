"""Regression of third-class fare on distance, used to impute missing fares and detect misparsed ones."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log2, percentile_approx

from trackloom.analytics.fares import get_first_row_per_pair
from trackloom.functions.numbers import is_positive, positive_or_null
from trackloom.models.holdout import is_test_pair
from trackloom.models.store import ModelStore
from trackloom.schemas import SERVICE_PAIR_KEY
from trackloom.session import materialize_and_count

_TRAINING_FILTER = "NOT is_test AND fare IS NOT NULL"
_BANDS_PER_DOUBLING = 4


def get_pair_fares(service_rows: DataFrame) -> DataFrame:
    """Return each pair's first positive ``distance_km``, that row's ``fare``, and ``is_test``."""
    valid_df = service_rows.filter(is_positive("total_distance_km"))
    return get_first_row_per_pair(valid_df, "total_distance_km", "price_3rd_rs").select(
        *SERVICE_PAIR_KEY,
        col("total_distance_km").alias("distance_km"),
        positive_or_null("price_3rd_rs").alias("fare"),
        is_test_pair(SERVICE_PAIR_KEY).alias("is_test"),
    )


def fit_fare_model(training_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression to the median fare per distance band; ``transform`` adds ``predicted_fare``.

    Medians are robust to misparsed fares, and log-scale bands stay few regardless of the number of pairs.
    """
    bands_df = training_df.groupBy(
        floor(log2("distance_km") * _BANDS_PER_DOUBLING)
    ).agg(
        percentile_approx("distance_km", 0.5).alias("distance_km"),
        percentile_approx("fare", 0.5).alias("fare"),
        count("*").alias("n_pairs"),
    )
    regressor = IsotonicRegression(
        featuresCol="distance_km",
        labelCol="fare",
        weightCol="n_pairs",
        predictionCol="predicted_fare",
    )
    return regressor.fit(bands_df)


def learn_fares(service_rows: DataFrame, store: ModelStore) -> DataFrame:
    """Fit on the training pairs, save the model with its test error, and return predictions for all pairs.

    If there are no training fares, nothing is saved and the prediction falls back to one unit per kilometre.
    """
    pairs_df, n_training = materialize_and_count(
        get_pair_fares(service_rows), _TRAINING_FILTER
    )
    if not n_training:
        return pairs_df.withColumn("predicted_fare", col("distance_km"))

    training_df = pairs_df.filter(_TRAINING_FILTER)
    model = fit_fare_model(training_df)
    predictions_df = model.transform(pairs_df)
    median_fare = training_df.agg(percentile_approx("fare", 0.5)).first()[0]
    metrics_df = predictions_df.filter("is_test").agg(
        count("fare").alias("n_test"),
        avg(F.abs(col("fare") - col("predicted_fare"))).alias("mean_absolute_error"),
        avg(F.abs(col("fare") - median_fare)).alias("baseline_mean_absolute_error"),
    )
    store.save(model, metrics_df)
    return predictions_df

"""Classify trains by their service characteristics, to impute types that could not be parsed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    log1p,
    try_divide,
    upper,
)

from trackloom.analytics.timetable import with_ride_times
from trackloom.functions.numbers import positive_or_null
from trackloom.functions.times import HOUR_S, seconds_until, parse_service_time
from trackloom.models.holdout import repartition_deterministically, is_test_train
from trackloom.models.store import ModelStore
from trackloom.operators.keyed import first_per_key
from trackloom.operators.services import with_normalized_train_no
from trackloom.schemas import PRICE_COLUMNS
from trackloom.session import materialize

# Features are non-negative, so a tree can separate this sentinel from every real value.
_MISSING_VALUE = -1.0


def build_train_features(service_rows: DataFrame) -> DataFrame:
    """Build ``features`` per ``train_no`` from speed, dwell times, distances and fare classes, never from labels."""
    distance_km = positive_or_null("total_distance_km")
    rides_df = with_ride_times(with_normalized_train_no(service_rows)).withColumns(
        {
            "km": distance_km,
            "speed": try_divide(distance_km * HOUR_S, "ride_s"),
            "wait": seconds_until(
                parse_service_time("start_arrival_time"), col("departure_s")
            ),
        }
    )
    # Average in log space to limit the effect of outliers from misparsed rows.
    features = [
        avg(log1p("speed")),
        F.max(log1p("speed")),
        avg(log1p("wait")),
        F.min("wait"),
        F.max("wait"),
        log1p(F.min("km")),
        log1p(F.max("km")),
        *(
            avg(col("available_classes").rlike(f"(?i){fare_class}").cast("int"))
            for fare_class in PRICE_COLUMNS
        ),
    ]
    # Casting to single precision drops the low-order digits of a sum, which depend on row order.
    imputed_features = [
        coalesce(feature.cast("float"), lit(_MISSING_VALUE)) for feature in features
    ]
    return rides_df.groupBy("train_no").agg(
        array_to_vector(array(*imputed_features)).alias("features")
    )


def get_known_types(service_rows: DataFrame) -> DataFrame:
    """Return each labelled train's ``known_type``: its most frequent label, in upper case."""
    labelled_df = with_normalized_train_no(service_rows).filter(isnotnull("train_type"))
    label_counts_df = labelled_df.groupBy(
        "train_no", upper("train_type").alias("known_type")
    ).count()
    return first_per_key(
        label_counts_df, ["train_no"], desc("count"), "known_type"
    ).drop("count")


def learn_train_types(
    service_rows: DataFrame, store: ModelStore, max_types: int = 10_000
) -> DataFrame:
    """Fit on the training set, save the model with its test accuracy, and return predictions for all trains.

    The saved model adds ``predicted_type`` to the output of :func:`build_train_features`.

    Raises:
        ValueError: If the training set has more than ``max_types`` distinct types. The model must store every label.
    """
    features_df = build_train_features(service_rows).join(
        get_known_types(service_rows), "train_no", "left"
    )
    trains_df = materialize(
        repartition_deterministically(
            features_df.withColumn("is_test", is_test_train()), "train_no"
        )
    )
    output_cols = ["train_no", "known_type", "is_test", "predicted_type"]
    training_df = trains_df.filter("NOT is_test AND known_type IS NOT NULL")
    type_counts_df = (
        training_df.groupBy("known_type").count().orderBy(desc("count"), "known_type")
    )
    types = [row.known_type for row in type_counts_df.take(max_types + 1)]
    if len(types) > max_types:
        raise ValueError(
            f"train_type has more than {max_types} values, so it hardly holds types"
        )
    if not types:
        return trains_df.withColumn("predicted_type", lit(None).cast("string")).select(
            *output_cols
        )

    label = array_position(lit(types), col("known_type")) - 1
    # Spark rejects more than 100 classes unless the label metadata specifies the class count.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(types), 2)}}
    classifier = DecisionTreeClassifier(
        maxDepth=3 + len(types).bit_length(), minInstancesPerNode=3, seed=1
    )
    tree_model = classifier.fit(
        training_df.select(
            "features", label.cast("double").alias("label", metadata=label_metadata)
        )
    )
    model = PipelineModel(
        [
            tree_model,
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=types
            ),
        ]
    )
    predictions_df = model.transform(trains_df).select(*output_cols)
    metrics_df = predictions_df.filter("is_test").agg(
        count("known_type").alias("n_test"),
        avg((col("known_type") == col("predicted_type")).cast("int")).alias("accuracy"),
        avg((col("known_type") == types[0]).cast("int")).alias("baseline_accuracy"),
    )
    store.save(model, metrics_df)
    return predictions_df

"""Cluster stations by daily departure profile, such as morning peak, evening peak or all-day service."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, floor, lit
from pyspark.sql.types import ArrayType

from trackloom.functions.times import DAY_S, is_service_time, parse_service_time
from trackloom.models.holdout import repartition_deterministically
from trackloom.schemas import DOUBLE, LONG, record
from trackloom.session import materialize
from trackloom.sources.datasets import Dataset

_N_TIME_BUCKETS = 6
_CLUSTER_MEAN_SCHEMA = record(cluster=LONG, n_stations=LONG, profile=ArrayType(DOUBLE))


def build_departure_profiles(
    service_rows: DataFrame, min_departures: int = 5
) -> DataFrame:
    """Compute each station's ``profile``: the fraction of its distinct departure times in each four-hour bucket."""
    times_df = service_rows.select(
        col("start_station_id").alias("station_id"), "start_departure_time"
    ).distinct()
    time_bucket = floor(
        parse_service_time("start_departure_time") / (DAY_S // _N_TIME_BUCKETS)
    )
    departures_df = times_df.filter(is_service_time("start_departure_time")).withColumn(
        "part", time_bucket
    )
    fractions = array(
        *(
            count_if(col("part") == index) / count("*")
            for index in range(_N_TIME_BUCKETS)
        )
    )
    profiles_df = departures_df.groupBy("station_id").agg(
        count("*").alias("n_departures"), fractions.alias("profile")
    )
    return profiles_df.filter(col("n_departures") >= min_departures)


def cluster_means_dataset(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(spark, f"{folder}/cluster_means", _CLUSTER_MEAN_SCHEMA)


def cluster_stations(
    service_rows: DataFrame, folder: str, n_clusters: int = 5
) -> DataFrame:
    """Add a k-means ``cluster`` to each departure profile and save each cluster's mean profile."""
    profiles_df = materialize(
        repartition_deterministically(
            build_departure_profiles(service_rows), "station_id"
        )
    )
    clustered_df = _with_cluster(profiles_df, n_clusters)
    mean_profile = array(
        *(avg(col("profile")[index]) for index in range(_N_TIME_BUCKETS))
    )
    means_df = clustered_df.groupBy("cluster").agg(
        count("*").alias("n_stations"), mean_profile.alias("profile")
    )
    cluster_means_dataset(service_rows.sparkSession, folder).replace(means_df)
    return clustered_df


def _with_cluster(profiles_df: DataFrame, n_clusters: int) -> DataFrame:
    # Spark's k-means fails without at least two distinct points.
    if not profiles_df.agg(F.min("profile") != F.max("profile")).first()[0]:
        return profiles_df.withColumn("cluster", lit(0).cast("long"))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=n_clusters, maxIter=15, tol=1e-3, seed=1).fit(features_df)
    return model.transform(features_df).select(
        *profiles_df.columns, col("prediction").cast("long").alias("cluster")
    )

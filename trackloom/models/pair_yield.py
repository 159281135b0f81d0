"""Predict which planned pairs have direct trains, so that a crawl can prioritize them.

Two stations on the same line tend to be connected to, and unconnected from, the same other stations. Each station
is therefore summarized by two fixed-size bitsets, and a pair is scored by the overlap of its endpoints' bitsets.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from trackloom.models.holdout import is_test_pair
from trackloom.models.store import ModelStore
from trackloom.operators.crawl_log import has_pair, is_success
from trackloom.operators.keyed import first_per_key, skew_join
from trackloom.operators.pairs import generate_member_pairs
from trackloom.operators.stations import join_shared_networks, get_network_members
from trackloom.schemas import PAIR_KEY
from trackloom.session import materialize

_WORD_INDICES = range(4)
_BITS_PER_WORD = 64
_TRAINING_FILTER = "NOT is_test AND has_trains IS NOT NULL"


def build_pair_labels(log: DataFrame) -> DataFrame:
    """Label each successfully fetched pair with ``has_trains``: whether any visit wrote a row."""
    visits_df = log.filter(has_pair() & is_success() & (col("rows_written") >= 0))
    return visits_df.groupBy(*PAIR_KEY).agg(
        (F.max("rows_written") > 0).alias("has_trains")
    )


def build_pair_features(stations: DataFrame, log: DataFrame) -> DataFrame:
    """Return every planned pair with ``has_trains``, ``is_test`` and ``features``.

    To avoid label leakage, features use only training pairs and exclude both directions of the pair itself, so
    labelled and unvisited pairs look alike to the model. A pair in several networks uses the lowest ``network_id``.
    """
    _, planned_features_df = _build_labelled_and_planned_features(stations, log)
    return planned_features_df


def _build_labelled_and_planned_features(
    stations: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return features for labelled pairs and for all planned pairs. The far larger planned set is never materialized."""
    labels_df = materialize(build_pair_labels(log))
    is_test = is_test_pair(PAIR_KEY)
    labelled_df = materialize(
        join_shared_networks(labels_df, stations).withColumn("is_test", is_test)
    )
    planned_df = skew_join(
        generate_member_pairs(get_network_members(stations)),
        labels_df,
        PAIR_KEY,
        "left",
    ).withColumn("is_test", is_test)
    profiles_df = materialize(
        _build_station_profiles(labelled_df.filter(_TRAINING_FILTER))
    )
    return _with_features(labelled_df, profiles_df), _with_features(
        planned_df, profiles_df
    )


def _with_features(network_pairs_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    pairs_df = first_per_key(network_pairs_df, PAIR_KEY, "network_id")
    for endpoint in ("start", "end"):
        endpoint_profiles_df = profiles_df.toDF(
            "network_id", f"{endpoint}_id", f"{endpoint}_served", f"{endpoint}_unserved"
        )
        pairs_df = skew_join(
            pairs_df, endpoint_profiles_df, ["network_id", f"{endpoint}_id"], "left"
        )
        pairs_df = pairs_df.withColumn(
            f"{endpoint}_itself", _to_bitset(f"{endpoint}_id")
        )

    def log_odds(endpoint: str) -> Column:
        return F.log(
            (_intersection_size(f"{endpoint}_served") + 0.5)
            / (_intersection_size(f"{endpoint}_unserved") + 0.5)
        )

    stats_df = pairs_df.withColumns(
        {
            "start_odds": log_odds("start"),
            "end_odds": log_odds("end"),
            "n_both": _intersection_size("start_served", "end_served"),
            "n_one": _intersection_size("start_served", "end_unserved")
            + _intersection_size("start_unserved", "end_served"),
        }
    )
    features = array(
        least("start_odds", "end_odds"),
        greatest("start_odds", "end_odds"),
        log1p("n_both"),
        log1p("n_one"),
        expr("n_both / (n_both + n_one + 1)"),
    )
    return stats_df.select(
        *PAIR_KEY, "has_trains", "is_test", features.alias("features")
    )


def _build_station_profiles(training_df: DataFrame) -> DataFrame:
    """Per network and station, build bitsets of the stations known to have, and to lack, direct trains with it."""
    neighbours_df = training_df.selectExpr(
        "network_id",
        "has_trains",
        "stack(2, start_id, end_id, end_id, start_id) AS (station_id, other_id)",
    ).withColumn("other", _to_bitset("other_id"))

    def union_where(condition: str) -> Column:
        return struct(
            *(
                expr(f"bit_or(if({condition}, other.word{word}, 0L)) AS word{word}")
                for word in _WORD_INDICES
            )
        )

    return neighbours_df.groupBy("network_id", "station_id").agg(
        union_where("has_trains").alias("served"),
        union_where("NOT has_trains").alias("unserved"),
    )


def _to_bitset(station_col: str) -> Column:
    """Hash a station id to a bitset with a single bit set, stored as a struct of 64-bit words."""
    bit_index = f"pmod(hash({station_col}), {_BITS_PER_WORD * len(_WORD_INDICES)})"
    bit_mask = f"shiftleft(1L, {bit_index} % {_BITS_PER_WORD})"
    words = (
        f"if({bit_index} DIV {_BITS_PER_WORD} = {word}, {bit_mask}, 0L) AS word{word}"
        for word in _WORD_INDICES
    )
    return struct(*map(expr, words))


def _intersection_size(*bitset_cols: str) -> Column:
    """Count the stations in the intersection of the given bitsets, excluding the pair's own endpoints."""
    operands = [*bitset_cols, "~start_itself", "~end_itself"]
    word_exprs = (
        " & ".join(f"{operand}.word{word}" for operand in operands)
        for word in _WORD_INDICES
    )
    return coalesce(
        expr(" + ".join(f"bit_count({word_expr})" for word_expr in word_exprs)), lit(0)
    )


def score_pairs(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` from :func:`build_pair_features` with ``score``, the probability that a pair has trains."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return features_df.withColumn("score", 1 / (1 + exp(-log_odds))).drop("features")


def learn_pair_yield(
    stations: DataFrame, log: DataFrame, store: ModelStore
) -> DataFrame:
    """Fit on the training pairs, save the model with its test metrics, and return scores for all planned pairs.

    Unless the training set contains both classes, nothing is saved and every score is 0.5.
    """
    labelled_df, planned_df = _build_labelled_and_planned_features(stations, log)
    labelled_df = materialize(labelled_df)
    label = col("has_trains").cast("double")
    has_both_labels = F.min(label) < F.max(label)
    training_df = labelled_df.filter(_TRAINING_FILTER).withColumns(
        {"label": label, "features": array_to_vector("features")}
    )
    if not training_df.agg(has_both_labels).first()[0]:
        return planned_df.drop("features").withColumn("score", lit(0.5))

    model = LogisticRegression(maxIter=15, regParam=0.001).fit(training_df)
    test_df = (
        score_pairs(model, labelled_df)
        .filter("is_test AND has_trains IS NOT NULL")
        .withColumn("label", label)
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    store.save(
        model,
        test_df.agg(
            count("*").alias("n_test"),
            when(has_both_labels, auc).alias("area_under_roc"),
        ),
    )
    return score_pairs(model, planned_df)

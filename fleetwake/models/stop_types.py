"""Cluster stops by visit count, number of routes and dwell time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    when,
)

from fleetwake.analytics.basics import dwells
from fleetwake.operators.quantiles import percentile, rank_values
from fleetwake.workspace import materialize


def stop_profiles(events: DataFrame) -> DataFrame:
    """Return each stop's ``visits``, distinct ``routes`` count and exact ``median_dwell_s``."""
    stop_visits = dwells(events)
    traffic = stop_visits.groupBy("stop").agg(
        count("*").alias("visits"), count_distinct("route").alias("routes")
    )
    ranked = rank_values(stop_visits, ["stop"], "dwell_s", step=120)
    return traffic.join(
        ranked.groupBy("stop").agg(percentile(0.5).alias("median_dwell_s")), "stop"
    )


def cluster_stops(
    events: DataFrame,
    num_clusters: int = 4,
    max_attempts: int = 8,
    max_unexplained: float = 0.45,
) -> DataFrame:
    """Return the stop profiles with a ``cluster_id`` from k-means on standardised features.

    K-means can converge to a poor local optimum, so it is run with up to ``max_attempts`` seeds, until no
    cluster is empty and the fraction of unexplained variance is at most ``max_unexplained``.
    """
    profiles = materialize(stop_profiles(events), "stop-profiles")
    features = [log("visits"), log("routes"), col("median_dwell_s")]
    summary = profiles.agg(
        count("*").alias("stops"),
        count_distinct(*features).alias("kinds"),
        array(*map(avg, features)).alias("means"),
        array(*(when(F.min(f) < F.max(f), stddev_pop(f)) for f in features)).alias(
            "spreads"
        ),
    ).first()
    if min(summary.kinds, num_clusters) < 2:
        return profiles.withColumn("cluster_id", lit(0))

    scaled = [
        (f - mean) / stddev
        for f, mean, stddev in zip(features, summary.means, summary.spreads)
        if stddev
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    attempts = []
    for seed in range(max_attempts):
        kmeans = KMeans(
            k=min(summary.kinds, num_clusters),
            seed=seed,
            maxIter=300,
            tol=1e-9,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features_df)
        num_empty_clusters = kmeans.getK() - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / (summary.stops * len(scaled))
        attempts.append((num_empty_clusters, unexplained_ratio, seed, model))
        if not num_empty_clusters and unexplained_ratio <= max_unexplained:
            break
    return min(attempts)[-1].transform(features_df).drop("features")

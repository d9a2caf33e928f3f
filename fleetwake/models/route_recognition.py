"""Classify a journey's route using only its positions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    max_by,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from fleetwake.analytics.basics import fixes
from fleetwake.functions.geo import grid_cell
from fleetwake.models.holdout import split_by_day
from fleetwake.operators.joins import join_group_aggregates, sealed
from fleetwake.operators.requests import Day
from fleetwake.schema import JOURNEY_KEYS


def extract_track_features(
    events: DataFrame, min_fixes: int = 10, grid: tuple[int, int] = (1000, 2000)
) -> DataFrame:
    """Return one row per journey and hashed feature (``clue``): a visited grid cell, alone or crossed with endpoint cells.

    Routes that share a street have different endpoints, so the feature crosses distinguish them. The single-cell
    features still match when a track is truncated.
    """
    cells = sealed(
        fixes(events)
        .select(*JOURNEY_KEYS, "fix.*")
        .groupBy(*JOURNEY_KEYS, xxhash64(*grid_cell(*grid)).alias("cell"))
        .agg(
            count("*").alias("fixes"),
            F.min("tst").alias("entered"),
            F.max("tst").alias("left"),
        )
    )
    endpoints = sort_array(array(min_by("cell", "entered"), max_by("cell", "left")))
    tracks = cells.groupBy(*JOURNEY_KEYS).agg(
        endpoints.alias("ends"), F.sum("fixes").alias("total")
    )
    end_a, end_b = col("ends")[0], col("ends")[1]
    features = array(
        *(
            xxhash64("cell", *cross_cols)
            for cross_cols in ([], [end_a], [end_b], [end_a, end_b])
        )
    )
    return join_group_aggregates(
        cells, tracks.filter(col("total") >= min_fixes), JOURNEY_KEYS
    ).select(*JOURNEY_KEYS, explode(array_distinct(features)).alias("clue"))


@dataclass(frozen=True)
class RouteClassifier:
    """Weighted voting classifier: each feature votes for its most frequent route, weighted by its purity.

    Each feature has one vote however many routes share it, so cells on many routes cause no join fan-out.
    """

    votes: DataFrame
    routes: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> RouteClassifier:
        purity = F.max("count") / (F.sum("count") + 1)
        top_route = F.max(struct("count", "route"))["route"]
        feature_counts = features.groupBy("clue", "route").count()
        votes = feature_counts.groupBy("clue").agg(
            top_route.alias("candidate"), (purity**3).alias("weight")
        )
        return cls(votes, features.groupBy("route").agg(count("*").alias("sightings")))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each journey's ``predicted_route``, falling back to the most frequent route if no feature is known."""
        fallback_route = self.routes.agg(
            F.max(struct("sightings", "route"))["route"]
        ).scalar()
        return (
            join_group_aggregates(features, self.votes, ["clue"], "left")
            .groupBy(*JOURNEY_KEYS, "candidate")
            .agg(F.sum("weight").alias("support"))
            .groupBy(*JOURNEY_KEYS)
            .agg(F.max(struct("support", "candidate")).alias("winner"))
            .select(
                *JOURNEY_KEYS,
                coalesce("winner.candidate", fallback_route).alias("predicted_route"),
            )
        )


def infer_route_from_track(events: DataFrame, from_day: Day) -> DataFrame:
    """Train on journeys before ``from_day``, and predict the route of each remaining journey."""
    train, test = split_by_day(extract_track_features(events), from_day)
    model = RouteClassifier.fit(train)
    predictions = join_group_aggregates(
        model.predict(test), model.routes, ["route"], "left"
    )
    return predictions.select(
        *JOURNEY_KEYS,
        col("sightings").isNotNull().alias("route_known"),
        "predicted_route",
    )

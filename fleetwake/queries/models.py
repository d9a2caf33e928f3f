"""Models trained on the archive. Predictive models train on days before ``from_day`` and score the remaining days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.models import (
    late_finish,
    outliers,
    route_recognition,
    route_shapes,
    run_times,
    smoothing,
    stop_types,
)
from fleetwake.operators.requests import Day
from fleetwake.sources.tables import read_events

FIRST_PREDICTED_DAY = "2024-10-27"


def predict_run_times(
    spark: SparkSession, data_dir: str, from_day: Day = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return actual and predicted run times between consecutive served stops."""
    return run_times.predict_run_times(read_events(spark, data_dir), from_day)


def predict_late_finish(
    spark: SparkSession, data_dir: str, from_day: Day = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return each journey's late-finish label and the probability predicted from its first two minutes."""
    return late_finish.predict_late_finish(read_events(spark, data_dir), from_day)


def infer_route_from_track(
    spark: SparkSession, data_dir: str, from_day: Day = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Infer each journey's route from its positions, to label the journey or validate its reported route."""
    return route_recognition.infer_route_from_track(
        read_events(spark, data_dir), from_day
    )


def cluster_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into four types by traffic volume, route count and dwell time."""
    return stop_types.cluster_stops(read_events(spark, data_dir))


def infer_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a representative path for each route and direction."""
    return route_shapes.infer_route_shapes(read_events(spark, data_dir))


def unusual_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank journeys by how far their path, timing or sensor readings deviate from the route's baseline."""
    return outliers.rank_journey_outliers(read_events(spark, data_dir))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed estimate of the vehicle's position for every position message."""
    return smoothing.smooth_tracks(read_events(spark, data_dir))

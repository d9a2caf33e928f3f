"""Predict the run time to the next stop."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from fleetwake.analytics.basics import hops
from fleetwake.models.holdout import split_by_day
from fleetwake.operators.joins import join_group_aggregates
from fleetwake.operators.requests import Day
from fleetwake.schema import JOURNEY_KEYS

# Weight of the prior (the coarser estimate), as a pseudo-count added to a link's observed rides.
_PRIOR_RIDES = 0.3
_DEFAULT_RUN_TIME_S = 90.0


@dataclass(frozen=True)
class RunTimeModel:
    """Median run time per link. Medians minimise absolute error and are robust to outliers such as a stuck vehicle.

    The estimate for a link with few rides is shrunk towards the median of both directions between its stops. That in
    turn is shrunk towards the network-wide median, which is also the fallback for unseen links.
    """

    links: DataFrame
    network_s: float

    @classmethod
    def fit(cls, rides: DataFrame) -> RunTimeModel:
        network_median_s = (
            rides.agg(percentile_approx("run_s", 0.5)).first()[0] or _DEFAULT_RUN_TIME_S
        )
        forward = rides.select(
            "from_stop", "to_stop", "run_s", col("run_s").alias("own_s")
        )
        reverse = rides.select(
            col("to_stop").alias("from_stop"),
            col("from_stop").alias("to_stop"),
            "run_s",
        )
        links = (
            forward.unionByName(reverse, allowMissingColumns=True)
            .groupBy("from_stop", "to_stop")
            .agg(
                _shrink_median(
                    "own_s", _shrink_median("run_s", lit(network_median_s))
                ).alias("predicted_s")
            )
        )
        return cls(links, network_median_s)

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_s``, using only ``from_stop`` and ``to_stop``."""
        return join_group_aggregates(
            rides, self.links, ["from_stop", "to_stop"], "left"
        ).fillna(self.network_s, "predicted_s")


def predict_run_times(events: DataFrame, from_day: Day) -> DataFrame:
    """Train on hops before ``from_day``, and return the actual and predicted run time of each remaining hop."""
    train, test = split_by_day(hops(events), from_day)
    predictions = RunTimeModel.fit(train).predict(test)
    return predictions.select(
        *JOURNEY_KEYS,
        "from_stop",
        "to_stop",
        col("run_s").alias("actual_s"),
        "predicted_s",
    )


def _shrink_median(col_name: str, prior: Column) -> Column:
    """Return the group's median shrunk towards ``prior`` on a log scale, or ``prior`` if the group has no values."""
    weight = count(col_name) / (count(col_name) + _PRIOR_RIDES)
    return coalesce(
        prior * (percentile_approx(col_name, 0.5, 1000) / prior) ** weight, prior
    )

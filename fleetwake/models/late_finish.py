"""Predict from its first minutes whether a journey will finish late."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    lit,
    max_by,
    min_by,
    when,
)

from fleetwake.analytics.basics import readings
from fleetwake.functions.times import seconds_between
from fleetwake.functions.values import clamp
from fleetwake.models.holdout import split_by_day
from fleetwake.operators.joins import join_group_aggregates
from fleetwake.operators.requests import Day
from fleetwake.operators.sequences import scan_by_time, running_min
from fleetwake.schema import JOURNEY_KEYS, LINE_KEYS

LATE_MINUTES = 2

# Larger delays come from clock errors or incorrect sign-ons, and would dominate a linear model.
_MAX_DELAY_MINUTES = 10.0
# Pseudo-count that shrinks a route's mean delay growth towards zero.
_PRIOR_JOURNEYS = 20


def extract_early_delay_features(
    events: DataFrame, observation_s: float = 120
) -> DataFrame:
    """For each journey longer than ``observation_s``, return ``dl`` at its start, at that cutoff and at its end."""
    observed_tst = when(
        seconds_between("first_tst", "tst") <= observation_s, col("tst")
    )
    return (
        scan_by_time(readings(events, "dl"), JOURNEY_KEYS, first_tst=running_min("tst"))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            min_by("dl", "tst").alias("first_dl"),
            max_by("dl", observed_tst).alias("early_dl"),
            max_by("dl", "tst").alias("last_dl"),
            bool_or(observed_tst.isNull()).alias("goes_on"),
        )
        .filter("goes_on")
        .drop("goes_on")
        .withColumn("finished_late", col("last_dl") <= -60 * LATE_MINUTES)
    )


@dataclass(frozen=True)
class LateFinishModel:
    """Logistic regression on the early delay, its growth so far, and the route's mean delay growth after that."""

    usual_growth: DataFrame
    # The defaults apply unless the training data has both classes, and assume that the delay stays constant.
    intercept: float = -LATE_MINUTES
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)

    @classmethod
    def fit(cls, journeys: DataFrame) -> LateFinishModel:
        growth = F.sum(
            _clamped_delay_minutes("last_dl") - _clamped_delay_minutes("early_dl")
        ) / (count("*") + _PRIOR_JOURNEYS)
        baseline = cls(journeys.groupBy(*LINE_KEYS).agg(growth.alias("usual_growth")))
        if not journeys.agg(F.min("finished_late") < F.max("finished_late")).first()[0]:
            return baseline
        examples = baseline._with_features(journeys).select(
            array_to_vector(col("features")).alias("features"),
            col("finished_late").cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        return cls(
            baseline.usual_growth,
            fitted.intercept,
            tuple(map(float, fitted.coefficients.toArray())),
        )

    def predict(self, journeys: DataFrame) -> DataFrame:
        """Add ``late_score``, using only the route, direction, ``first_dl`` and ``early_dl``."""
        log_odds = sum(
            (col("features")[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        return (
            self._with_features(journeys)
            .withColumn("late_score", 1 / (1 + exp(-log_odds)))
            .drop("features")
        )

    def _with_features(self, journeys: DataFrame) -> DataFrame:
        early_delay = _clamped_delay_minutes("early_dl")
        growth = early_delay - _clamped_delay_minutes("first_dl")
        features = array(early_delay, growth, coalesce("usual_growth", lit(0.0))).alias(
            "features"
        )
        return join_group_aggregates(
            journeys, self.usual_growth, LINE_KEYS, "left"
        ).select(*journeys.columns, features)


def predict_late_finish(events: DataFrame, from_day: Day) -> DataFrame:
    """Train on journeys before ``from_day``, and return the actual outcome and score of each remaining journey."""
    train, test = split_by_day(extract_early_delay_features(events), from_day)
    return (
        LateFinishModel.fit(train)
        .predict(test)
        .select(*JOURNEY_KEYS, "finished_late", "late_score")
    )


def _clamped_delay_minutes(col_name: str) -> Column:
    return clamp(col(col_name) / -60, -_MAX_DELAY_MINUTES, _MAX_DELAY_MINUTES)

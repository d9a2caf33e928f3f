"""Time-based train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetwake.operators.requests import Day, day_literal
from fleetwake.workspace import materialize


def split_by_day(examples: DataFrame, day: Day) -> tuple[DataFrame, DataFrame]:
    """Split into train (operating days before ``day``) and test sets, materializing the input to avoid recomputation."""
    examples = materialize(examples, "examples")
    is_train = col("oday") < day_literal(day)
    return examples.filter(is_train), examples.filter(~is_train)

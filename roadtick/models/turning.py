"""Predicting the link that a vehicle takes next."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from roadtick.functions.clock import timestamp_literal
from roadtick.operators.joins import lookup_join
from roadtick.operators.tracks import extract_turns
from roadtick.sources.workspace import materialize


def predict_next_links(positions: DataFrame, train_until: datetime) -> DataFrame:
    """Train on turns before ``train_until`` and return the predicted and actual next link for the remaining turns.

    The prediction is the most frequent next link for the same link and destination, falling back to the most
    frequent next link across all destinations.
    """
    turns = materialize(extract_turns(positions, "destination"))
    is_training = col("time") < timestamp_literal(train_until)
    counts = (
        turns.filter(is_training)
        .groupBy("link", "destination", "next_link")
        .agg(count("*").alias("n"))
    )
    pooled_counts = counts.groupBy("link", "next_link").agg(F.sum("n").alias("n"))

    holdout = turns.filter(~is_training)
    joined = lookup_join(
        holdout,
        _most_frequent_next_link(counts, ["link", "destination"], "specific"),
        ["link", "destination"],
        "left",
    )
    joined = lookup_join(
        joined,
        _most_frequent_next_link(pooled_counts, ["link"], "general"),
        ["link"],
        "left",
        skewed_like=holdout,
    )
    predictions = joined.withColumn("prediction", coalesce("specific", "general"))
    return predictions.selectExpr(
        "name", "time", "link", "next_link AS actual_link", "prediction.*"
    )


def _most_frequent_next_link(
    counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the most frequent next link and its probability for each group, breaking ties by link name."""
    mode_sql = "min_by(next_link, struct(-n, next_link)) AS predicted_link"
    return counts.groupBy(*group_cols).agg(
        expr(f"struct({mode_sql}, max(n) / sum(n) AS probability) AS {output_col}")
    )

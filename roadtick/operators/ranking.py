"""Ranking and top-N operators that preserve ties and avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
)

from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import with_preceding_sum
from roadtick.sources.workspace import materialize


def select_winners(
    scores: DataFrame,
    metric_col: str,
    lowest: bool = False,
    per: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Return the rows with the highest (or ``lowest``) non-null metric, overall or within each ``per`` group.

    ``scores`` is evaluated twice and must be exactly reproducible, so materialize any metric derived from
    a floating-point sum. If ``decimals`` is set, metrics are rounded to that many places for comparison.
    """
    score = col(metric_col) if decimals is None else F.round(metric_col, decimals)
    scored = scores.withColumn("score", score)
    best_scores = scored.groupBy(*per).agg(
        (F.min if lowest else F.max)("score").alias("score")
    )
    return scored.join(best_scores, [*per, "score"], "left_semi").select(scores.columns)


def flag_winners(
    scores: DataFrame,
    metric_col: str,
    flag_col: str,
    lowest: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` that marks the overall winners, as defined by ``select_winners``."""
    score = col(metric_col) if decimals is None else F.round(metric_col, decimals)
    best_score = scores.select((F.min if lowest else F.max)(score)).scalar()
    return scores.withColumn(flag_col, coalesce(score == best_score, lit(False)))


def summarize_winners(
    winners: DataFrame, question: str, winner_col: str, metric_col: str
) -> DataFrame:
    """Summarize a question in one row: the outcome (none, single or tie) and the winners' count, metric and names."""
    summary = winners.agg(
        count("*").alias("n_winners"),
        F.max(metric_col).cast("double").alias("value"),
        sort_array(collect_list(winner_col)).alias("winners"),
    )
    outcome = expr(
        "CASE n_winners WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'tie' END"
    )
    return summary.select(
        lit(question).alias("question"), outcome.alias("outcome"), "*"
    )


def with_rank(scores: DataFrame, metric_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a larger metric, or null for a null metric.

    As with ``select_winners``, the metric must be deterministic across evaluations of ``scores``.
    """
    value_counts = (
        scores.filter(col(metric_col).isNotNull())
        .groupBy(metric_col)
        .agg(count("*").alias("n_tied"))
    )
    ranks = with_preceding_sum(
        value_counts, [desc(metric_col)], "n_tied", "n_above"
    ).selectExpr(metric_col, f"n_above + 1 AS {rank_col}")
    return lookup_join(scores, ranks, [metric_col], "left").select(
        *scores.columns, rank_col
    )


def top_n_by_count(
    counts: DataFrame, count_col: str, per: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by an integer count, including ties.

    Only each group's distinct counts are sorted. Counts that sum to S have fewer than sqrt(2S) distinct values.
    """
    counts = materialize(counts)
    value_counts = counts.groupBy(*per, count_col).agg(count("*").alias("n_tied"))
    cumulative_rows = F.sum("n_tied").over(
        Window.partitionBy(*per).orderBy(desc(count_col))
    )
    ranked = value_counts.select(
        *per, count_col, (cumulative_rows - col("n_tied") + 1).alias(rank_col)
    )
    return lookup_join(
        counts, ranked.filter(col(rank_col) <= n), [*per, count_col]
    ).select(*counts.columns, rank_col)

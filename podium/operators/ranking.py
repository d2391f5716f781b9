"""Ranking operators: top ranks with ties, rows at an extreme, leaders per group.

Global ranks are computed on the few distinct top scores, never by moving every
scored row into one window partition: the k best distinct values are found with
a bounded sort-and-limit, ranked among themselves and broadcast back. That side
has at most k rows, so its size is proven whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_dense_ranks(scores: DataFrame, score: str, k: int,
                    rank_col: str = "dense_rank") -> DataFrame:
    """Rows whose score is among the k highest distinct scores, with the dense rank.

    Ties share a rank and the next distinct score takes the next rank, so more
    than k rows can come back.
    """
    top_values = (scores.select(score).where(F.col(score).isNotNull()).distinct()
                  .orderBy(F.desc(score)).limit(k))
    ranked = top_values.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.desc(score))))
    return scores.join(F.broadcast(ranked), score)


def top_ranks(scores: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + the number of rows with a larger score) is at most k."""
    value_counts = (scores.where(F.col(score).isNotNull())
                    .groupBy(score).agg(F.count("*").alias("_rows"))
                    .orderBy(F.desc(score)).limit(k))
    above = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (value_counts
              .withColumn(rank_col, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0)))
                          .cast("int"))
              .where(F.col(rank_col) <= k)
              .drop("_rows"))
    return scores.join(F.broadcast(ranked), score)


def at_maximum(df: DataFrame, value: str | Column) -> DataFrame:
    """Rows whose value equals the column's maximum over the whole frame, ties kept.

    The maximum is a scalar subquery planned with the query, so no result
    passes through the driver while the plan is built.
    """
    value = F.col(value) if isinstance(value, str) else value
    return df.where(value == df.select(F.max(value)).scalar())


def leaders_per_group(df: DataFrame, groups: list[str], value: str,
                      positive_only: bool = True) -> DataFrame:
    """Rows holding the highest value within their group, ties kept."""
    best = F.max(value).over(Window.partitionBy(*groups))
    kept = df.withColumn("_best", best).where(F.col(value) == F.col("_best"))
    if positive_only:
        kept = kept.where(F.col(value) > 0)
    return kept.drop("_best")


def first_or_last(df: DataFrame, order: list[Column]) -> DataFrame:
    """The single first row under `order`: a bounded top-1 per partition, then one row."""
    return df.orderBy(*order).limit(1)

"""Full coverage (relational division): keys seen with every value of a universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_covering_all(pairs: DataFrame, key: str, value: str, universe: DataFrame,
                      count_col: str) -> DataFrame:
    """Keys whose distinct `value`s number as many as the universe's distinct values.

    `pairs` must only hold values of the universe, so an equal count means the
    key covers every value. The exact distinct count is planned as a two-level
    aggregate (first per key and value, then per key), both combined map-side.
    """
    total = universe.select(F.count_distinct(value)).scalar()
    return (pairs.groupBy(key)
            .agg(F.count_distinct(value).alias(count_col))
            .where(F.col(count_col) == total))

"""Category tally: one count column per medal colour for each group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.functions.columns import colour_counts, is_medal


def medal_tally(entries: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Medal rows counted per group and colour; groups without medals are absent.

    Every medal row counts once, so a team win counts once per member and a
    repeated row counts again. The medal filter runs before the shuffle and the
    counts are combined map-side, so a code holding a large share of the rows
    costs no more than its partial counts.
    """
    return (entries.where(is_medal())
            .groupBy(*keys)
            .agg(*colour_counts()))

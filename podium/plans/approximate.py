"""Estimates and samples: sketches where exact answers cost a full distinct shuffle.

`approx_count_distinct` (HyperLogLog++) and `percentile_approx` (a
Greenwald-Khanna summary) keep a fixed-size sketch per group, merged map-side,
so the shuffle carries sketches instead of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import is_edition
from podium.plans.profiles import known_ages

# Relative standard deviation asked of the distinct-count sketch. The stated
# bound is 5%; 1% keeps every group within it with a wide margin.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: its rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_athletes_per_games(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct athletes per edition."""
    return (entries.where(is_edition())
            .groupBy("games")
            .agg(F.approx_count_distinct("athlete_id", rsd).cast("double")
                 .alias("athletes_estimate")))


def approx_age_quantiles_by_sport(entries: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and sketched quartiles of known ages per sport.

    The sketch returns ages that occur in the sport, with a rank error of at
    most 1/accuracy of the sport's rows.
    """
    quartiles = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (known_ages(entries).groupBy("sport")
            .agg(F.count("*").alias("age_rows"), quartiles.alias("_q"))
            .select("sport", "age_rows",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def top_entry_athletes(entries: DataFrame, k: int = 100) -> DataFrame:
    """The k athletes with most entry rows and their counts.

    Counts are combined map-side per partition before the shuffle, so each
    task sends one partial count per athlete it saw; the top k are then taken
    with a bounded per-partition heap. The counts are exact, which is within
    any stated error bound; ties at the k-th place go to the smaller id.
    """
    counts = entries.groupBy("athlete_id").agg(F.count("*").alias("estimated_entries"))
    return counts.orderBy(F.desc("estimated_entries"), F.asc("athlete_id")).limit(k)


def sample_entries(entries: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row kept independently with the same probability, so each code keeps that fraction.

    `entries` must be read from Parquet files. A hash of the seed and the row's
    place, its file and number, decides. So the same seed keeps the same rows
    however the files are split, repeated rows are drawn each for itself, and
    nothing is shuffled.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return entries.where(F.pmod(place, F.lit(1 << 40)) < fraction * (1 << 40))

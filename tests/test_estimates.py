"""Sketch-based estimates and the sample, checked against exact answers and stated bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from podium import jobs
from podium.sources.tables import read_athlete_entries
from podium.plans.profiles import known_ages


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = {r.games: r.athletes_estimate
           for r in jobs.approx_distinct_athletes_per_games(spark, sf001).collect()}
    exact = {r.games: r.n for r in read_athlete_entries(spark, sf001)
             .where(F.col("games").rlike(r"^[0-9]{4} (Summer|Winter)\z"))
             .groupBy("games").agg(F.count_distinct("athlete_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for games, n in exact.items():
        assert abs(got[games] - n) <= 0.05 * n, (games, got[games], n)


def test_quartiles_within_rank_error(spark, sf001):
    ages = {}
    for r in known_ages(read_athlete_entries(spark, sf001)).collect():
        ages.setdefault(r.sport, []).append(r.age)
    for r in jobs.approx_age_quantiles_by_sport(spark, sf001).collect():
        values = ages[r.sport]
        n = len(values)
        assert r.age_rows == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            assert sum(v < q for v in values) <= (p + 0.01) * n
            assert sum(v <= q for v in values) >= (p - 0.01) * n


def test_heavy_hitters_bounds(spark, sf001):
    rows = jobs.approx_top_entry_athletes(spark, sf001).collect()
    counts = Counter(r.athlete_id for r in read_athlete_entries(spark, sf001)
                     .select("athlete_id").collect())
    n = sum(counts.values())
    k = 100
    assert len(rows) <= k
    kth = sorted(counts.values(), reverse=True)[k - 1]
    listed = {r.athlete_id for r in rows}
    for r in rows:
        assert counts[r.athlete_id] <= r.estimated_entries <= counts[r.athlete_id] + 0.001 * n
        assert counts[r.athlete_id] >= kth - 0.001 * n
    for a, c in counts.items():
        if c > kth + 0.001 * n:
            assert a in listed


def test_sample_fraction_per_code_and_repeatable(spark, sf001):
    first = jobs.sampled_entries_by_noc(spark, sf001)
    kept = Counter(r.noc for r in first.select("noc").collect())
    total = Counter(r.noc for r in read_athlete_entries(spark, sf001).select("noc").collect())
    f = 0.01
    for noc, n in total.items():
        assert abs(kept.get(noc, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1, noc
    again = jobs.sampled_entries_by_noc(spark, sf001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    kept = []
    for size in ("128m", "200k", "50k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            kept.append(sorted(map(str, jobs.sampled_entries_by_noc(spark, sf001).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[1] == kept[2] != []

"""Learned answers: k-means laws, held-out accuracy of the medal model, imputation error."""

import math

import numpy as np
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import models
from podium.sources.tables import read_athlete_entries


def test_body_clusters_obey_kmeans_laws(spark, sf001):
    rows = jobs.athlete_body_clusters(spark, sf001).collect()
    points = {(r.height, r.weight) for r in rows}
    clusters = {}
    for r in rows:
        clusters.setdefault(r.cluster, []).append(r)
    if len(points) >= 4:
        assert sorted(clusters) == [0, 1, 2, 3]
    centroids = {}
    for c, members in clusters.items():
        mean_h = np.mean([m.height for m in members])
        mean_w = np.mean([m.weight for m in members])
        assert all(abs(m.centroid_height - mean_h) < 1e-6 for m in members)
        assert all(abs(m.centroid_weight - mean_w) < 1e-6 for m in members)
        centroids[c] = (mean_h, mean_w)
    for r in rows:
        own = math.dist((r.height, r.weight), centroids[r.cluster])
        assert all(own <= math.dist((r.height, r.weight), ct) + 1e-9 for ct in centroids.values())
    exact = models.athlete_body_means(read_athlete_entries(spark, sf001)).count()
    assert len(rows) == exact


def test_medal_model_beats_chance_on_held_out_athletes(spark, sf001):
    auc = models.held_out_auc(read_athlete_entries(spark, sf001))
    # The test tables carry little signal (one code wins about 22% of its entries, the
    # others about 14%), so the bar is a margin of about two standard errors above chance.
    assert auc > 0.52
    scored = jobs.medal_probability_model(spark, sf001)
    stats = scored.agg(F.min("medal_probability"), F.max("medal_probability"),
                       F.count("*"), F.count_if("held_out")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == models.medal_features(read_athlete_entries(spark, sf001)).count()
    assert 0 < stats[3] < stats[2]


def test_imputation_beats_the_overall_mean_on_held_out_values(spark, sf001):
    entries = read_athlete_entries(spark, sf001)
    known = entries.where(F.col("height").rlike(r"^[0-9]{1,3}\z"))
    # Hide the height of a repeatable fifth of the rows that have one.
    hidden_flag = F.pmod(F.xxhash64("athlete_id", "games", "event"), F.lit(5)) == 0
    masked = entries.withColumn("_hide", F.coalesce(hidden_flag & F.col("height").rlike(r"^[0-9]{1,3}\z"), F.lit(False)))
    truth = {(r.athlete_id, r.games, r.event): float(r.height)
             for r in masked.where("_hide").select("athlete_id", "games", "event", "height").collect()}
    hidden = masked.withColumn("height", F.when(F.col("_hide"), F.lit("NA")).otherwise(F.col("height"))).drop("_hide")
    filled = models.impute_body_measures(hidden).collect()
    assert len(filled) == entries.where(F.col("games").rlike(r"^[0-9]{4} (Summer|Winter)\z")).count()
    overall = known.agg(F.avg(F.col("height").cast("double"))).first()[0]
    errors, baseline = [], []
    for r in filled:
        key = (r.athlete_id, r.games, r.event)
        if key in truth and r.height is not None:
            errors.append(abs(r.height - truth[key]))
            baseline.append(abs(overall - truth[key]))
            assert r.height_source != "observed"
    assert errors and np.mean(errors) < np.mean(baseline)


def test_models_answer_empty_input_with_empty_tables(spark, sf001):
    empty = read_athlete_entries(spark, sf001).limit(0)
    clusters = models.athlete_body_clusters(empty)
    assert clusters.count() == 0 and "centroid_weight" in clusters.columns
    scored = models.medal_probability(empty)
    assert scored.count() == 0 and "medal_probability" in scored.columns


def test_clusters_are_full_and_stable_for_few_distinct_points(spark, sf001):
    spots = [(150, 50), (160, 60), (170, 70), (180, 80), (190, 95), (200, 130)]
    for distinct in (4, 5, 6):
        # Two points hold nearly all athletes.
        people = [p for i, p in enumerate(spots[:distinct]) for _ in range(300 if i < 2 else 1)]
        rows = [(i, "1996 Summer", str(h), str(w)) for i, (h, w) in enumerate(people)]
        found = models.athlete_body_clusters(
            spark.createDataFrame(rows, "athlete_id long, games string, height string, weight string")).collect()
        centres = {r.cluster: (r.centroid_height, r.centroid_weight) for r in found}
        assert sorted(centres) == [0, 1, 2, 3]
        for r in found:
            own = math.dist((r.height, r.weight), centres[r.cluster])
            assert all(own <= math.dist((r.height, r.weight), c) + 1e-6 for c in centres.values())


def test_every_edition_entry_gets_a_probability_and_measures(spark, sf001):
    entries = read_athlete_entries(spark, sf001)
    n = entries.where(F.col("games").rlike(r"^[0-9]{4} (Summer|Winter)\z")).count()
    assert models.medal_probability(entries).where("medal_probability IS NOT NULL").count() == n
    assert models.impute_body_measures(entries).where("height IS NOT NULL AND weight IS NOT NULL").count() == n

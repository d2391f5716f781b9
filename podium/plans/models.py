"""Learned answers: body-type clusters, a medal probability model and body-measure imputation.

Training runs on Spark ML over per-athlete or per-entry rows, so it scales
with the cluster; features are built with built-in column expressions and ML
feature transformers, and every step keeps all rows (no sampling or caps).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import (decimal_value, edition_year, is_edition, is_medal,
                                      small_int)
from podium.session import ensure_checkpoint_dir


def athlete_body_means(entries: DataFrame) -> DataFrame:
    """Per athlete: mean height and weight over well-formed edition rows with both known."""
    return (entries.where(is_edition())
            .select("athlete_id", small_int("height").alias("_h"), decimal_value("weight").alias("_w"))
            .where(F.col("_h").isNotNull() & F.col("_w").isNotNull())
            .groupBy("athlete_id")
            .agg(F.avg("_h").alias("height"), F.avg("_w").alias("weight")))


# Columns of the body-type clusters answer.
CLUSTER_SCHEMA = ("athlete_id bigint, height double, weight double, cluster int, "
                  "centroid_height double, centroid_weight double")


def _nearest(centres: list[tuple[float, float]]) -> tuple[Column, Column]:
    """The number of the nearest centre, the first of equally near ones, and its squared distance."""
    squares = F.array(*((F.col("height") - h) ** 2 + (F.col("weight") - w) ** 2 for h, w in centres))
    return (F.array_position(squares, F.array_min(squares)) - 1).cast("int"), F.array_min(squares)


def body_centres(spots: DataFrame, k: int, seed: int) -> tuple[list[tuple[float, float]], list[tuple[float, float]]]:
    """Stable k-means over `spots` (height, weight, athletes): the centres that assign, and their members' means.

    Starts from Spark ML's k-means. An empty cluster is filled with the spot
    farthest from its centre, and rounds go on until no spot is nearer to
    another cluster's mean. Each round lowers the summed squares, so they end.
    """
    model = KMeans(k=k, seed=seed, featuresCol="_features", weightCol="athletes").fit(
        VectorAssembler(inputCols=["height", "weight"], outputCol="_features").transform(spots))
    centres = sorted({tuple(map(float, c)) for c in model.clusterCenters()})
    wanted = min(k, spots.count())
    while True:
        while len(centres) < wanted:
            far = spots.orderBy(_nearest(centres)[1].desc(), "height", "weight").first()
            centres.append((far.height, far.weight))
        nearest, _ = _nearest(centres)
        mean = lambda c: F.sum(F.col(c) * F.col("athletes")) / F.sum("athletes")
        means = [(r[1], r[2]) for r in spots.groupBy(nearest.alias("cluster")).agg(mean("height"), mean("weight"))
                 .orderBy("cluster").collect()]
        if len(means) == wanted:
            own = F.get(F.array(*((F.col("height") - h) ** 2 + (F.col("weight") - w) ** 2 for h, w in means)), nearest)
            if spots.where(own > _nearest(means)[1] + 1e-9).isEmpty():
                return centres, means
        centres = means


def athlete_body_clusters(entries: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Athletes in k body-type clusters by mean height and weight (Euclidean k-means).

    There are k clusters if there are k distinct points, each centroid is the
    mean of its members, and every athlete is with the nearest centroid.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    points = athlete_body_means(entries).checkpoint()
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    spots = points.groupBy("height", "weight").agg(F.count("*").cast("double").alias("athletes")).checkpoint()
    centres, means = body_centres(spots, k, seed)
    at = lambda i: F.get(F.array(*(F.lit(m[i]) for m in means)), F.col("cluster"))
    return points.withColumn("cluster", _nearest(centres)[0]).select(
        "athlete_id", "height", "weight", "cluster", at(0).alias("centroid_height"), at(1).alias("centroid_weight"))


def medal_features(entries: DataFrame) -> DataFrame:
    """One row per well-formed edition entry with the model's inputs and the label `won`."""
    return (entries.where(is_edition())
            .select("athlete_id", "games", "event",
                    small_int("age").cast("double").alias("age"),
                    small_int("height").cast("double").alias("height"),
                    decimal_value("weight").alias("weight"),
                    F.when(F.col("sex") == "F", 1.0).otherwise(0.0).alias("female"),
                    F.when(F.col("sex") == "M", 1.0).otherwise(0.0).alias("male"),
                    F.coalesce("sport", F.lit("unknown")).alias("sport"),
                    F.coalesce("noc", F.lit("unknown")).alias("noc"),
                    F.when(is_medal(), 1.0).otherwise(0.0).alias("won")))


def held_out_flag() -> Column:
    """True for a repeatable fifth of athletes (by a hash of athlete_id), kept out of training."""
    return F.pmod(F.xxhash64("athlete_id"), F.lit(1000)) < 200


def medal_model_pipeline() -> Pipeline:
    numeric = ["age", "height", "weight"]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric],
                strategy="median"),
        StringIndexer(inputCols=["sport", "noc"], outputCols=["_sport_ix", "_noc_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_sport_ix", "_noc_ix"], outputCols=["_sport_vec", "_noc_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in numeric]
                        + ["female", "male", "_sport_vec", "_noc_vec"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="won", maxIter=10_000, regParam=0.001),
    ])


def fit_medal_model(entries: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training athletes; return the model and every entry's features with `held_out`.

    The imputer, the indexers and the regression each pass over the training
    rows, so they are parsed once and kept (memory, then disk) while fitting
    only; a lost executor recomputes its share from the scan.
    """
    rows = medal_features(entries).withColumn("held_out", held_out_flag())
    training = rows.where(~F.col("held_out")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = medal_model_pipeline().fit(training)
    finally:
        training.unpersist()
    return model, rows


# Columns of the medal probability answer.
PROBABILITY_SCHEMA = ("athlete_id bigint, games string, event string, sport string, noc string, "
                      "medal_probability double, won int, held_out boolean")


def medal_probability(entries: DataFrame) -> DataFrame:
    """Every entry with the learned chance of a medal, whether one was won, and `held_out`.

    The model never saw the held-out athletes, so their rows measure it fairly.
    """
    if medal_features(entries).where(~held_out_flag()).isEmpty():
        return entries.sparkSession.createDataFrame([], PROBABILITY_SCHEMA)
    model, rows = fit_medal_model(entries)
    return model.transform(rows).select(
        "athlete_id", "games", "event", "sport", "noc",
        vector_to_array("probability").getItem(1).alias("medal_probability"),
        F.col("won").cast("int").alias("won"), "held_out")


def held_out_auc(entries: DataFrame) -> float:
    """Area under the ROC curve of the model on the held-out athletes."""
    model, rows = fit_medal_model(entries)
    evaluator = BinaryClassificationEvaluator(labelCol="won", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(rows.where(F.col("held_out"))))


def _era(games: str = "games"):
    return (F.floor(edition_year(games) / 10) * 10).cast("int")


def impute_body_measures(entries: DataFrame) -> DataFrame:
    """Every well-formed edition entry with height and weight, missing ones filled in.

    A missing value takes, in order: the mean of the athlete's known values;
    the mean for the entry's sex, sport and decade; the mean for its sex
    (`M`, `F` or any other); the mean of all.
    `height_source` and `weight_source` say which (or `observed`); a value
    stays null only when no entry has one. The fallback tables are
    aggregates joined back on their keys.
    """
    rows = (entries.where(is_edition())
            .select("athlete_id", "games", "event", "sex", "sport", _era().alias("era"),
                    small_int("height").cast("double").alias("height"),
                    decimal_value("weight").alias("weight")))
    athlete = rows.groupBy("athlete_id").agg(F.avg("height").alias("_ah"),
                                             F.avg("weight").alias("_aw"))
    group = rows.groupBy("sex", "sport", "era").agg(F.avg("height").alias("_gh"),
                                                    F.avg("weight").alias("_gw"))
    # At most three rows.
    known_sex = F.when(F.col("sex").isin("M", "F"), F.col("sex")).otherwise("other").alias("_sex")
    by_sex = rows.groupBy(known_sex).agg(F.avg("height").alias("_sh"), F.avg("weight").alias("_sw"))
    overall = rows.agg(F.avg("height").alias("_oh"), F.avg("weight").alias("_ow")).first()
    joined = (rows.withColumn("_sex", known_sex).join(athlete, "athlete_id", "left")
              .join(group, ["sex", "sport", "era"], "left")
              .join(F.broadcast(by_sex), "_sex", "left"))

    def filled(value: str, a: str, g: str, s: str, o: float | None):
        chosen = F.coalesce(F.col(value), F.col(a), F.col(g), F.col(s), F.lit(o).cast("double"))
        source = (F.when(F.col(value).isNotNull(), "observed").when(F.col(a).isNotNull(), "athlete")
                  .when(F.col(g).isNotNull(), "group").when(F.col(s).isNotNull(), "sex")
                  .when(F.lit(o is not None), "overall"))
        return chosen, source

    height, height_source = filled("height", "_ah", "_gh", "_sh", overall["_oh"])
    weight, weight_source = filled("weight", "_aw", "_gw", "_sw", overall["_ow"])
    return joined.select("athlete_id", "games", "event", "sex", "sport",
                         height.alias("height"), height_source.alias("height_source"),
                         weight.alias("weight"), weight_source.alias("weight_source"))

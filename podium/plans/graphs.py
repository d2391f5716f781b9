"""Graph analyses: co-medallist groups, athlete identity resolution and a rivalry rank.

Links come from shared keys (a team medal, a normalised identity) and are
resolved by label propagation over (member, key) rows, never by pairing the
members of a key. The rivalry rank is a power iteration whose scores flow
through per-event medal levels, so country pairs are never materialised either.
"""

from __future__ import annotations

from itertools import count

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from podium.functions.columns import edition_year, is_edition, is_medal, medal_strength, small_int
from podium.operators.components import components_with_size
from podium.session import ensure_checkpoint_dir

# Damping factor of the rivalry rank: the share of score passed along links.
DAMPING = 0.85


def team_medal_rows(entries: DataFrame) -> DataFrame:
    """Medal rows of well-formed editions with an event and a code."""
    return entries.where(is_edition() & is_medal() & F.col("event").isNotNull()
                         & F.col("noc").isNotNull())


def co_medalist_components(entries: DataFrame) -> DataFrame:
    """Each medallist's group of athletes linked by shared team medals, directly or through others.

    Two athletes are linked when both hold a medal row of the same edition,
    event, code and colour. component_id is the smallest athlete id of the
    group; an athlete who shared no medal forms a group of one.
    """
    memberships = team_medal_rows(entries).select("athlete_id", "games", "event", "noc", "medal")
    return components_with_size(memberships, "athlete_id", ["games", "event", "noc", "medal"],
                                "component_id", "component_size")


def _normalise(name: str | None) -> str | None:
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold().replace('"', "")
    return " ".join(folded.split())


@pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """NFKC form, full case folding, double quotes removed, white space collapsed and trimmed.

    Spark has no built-in Unicode normalisation, so this runs in Python on
    Arrow batches; callers apply it to distinct names only.
    """
    return names.map(_normalise)


def _named_rows(entries: DataFrame) -> DataFrame:
    return entries.where(is_edition() & F.col("name").isNotNull() & F.col("sex").isNotNull() & F.col("noc").isNotNull())


def athlete_identity_resolution(entries: DataFrame) -> DataFrame:
    """Athlete ids that are one person: linked by a shared (normalised name, sex, code).

    Names are normalised once per distinct stored name, then joined back, so
    the Python step sees each spelling once however many rows carry it.
    person_id is the smallest athlete id of the linked class.
    """
    rows = _named_rows(entries).select("athlete_id", "name", "sex", "noc").distinct()
    spellings = rows.select("name").distinct().withColumn("_key_name", normalised_name("name"))
    memberships = rows.join(spellings, "name").select("athlete_id", "_key_name", "sex", "noc")
    return components_with_size(memberships, "athlete_id", ["_key_name", "sex", "noc"],
                                "person_id", "person_size")


def person_register(entries: DataFrame) -> DataFrame:
    """One record per person: the athlete ids merged into it, and facts to judge the merge by.

    Name and sex are those on most of the person's rows, ties going to the
    smallest. Rows are reduced to one per athlete, name, sex and code before they
    meet the persons.
    """
    born = edition_year() - small_int("age")
    facts = _named_rows(entries).groupBy("athlete_id", "name", "sex", "noc").agg(
        F.count("*").alias("rows"), F.count_if(is_medal()).alias("medals"),
        F.min(edition_year()).alias("first"), F.max(edition_year()).alias("last"),
        F.min(born).alias("born_from"), F.max(born).alias("born_to"))
    rows = facts.join(athlete_identity_resolution(entries).select("athlete_id", "person_id"), "athlete_id")

    def most_frequent(column: str) -> DataFrame:
        counts = rows.groupBy("person_id", column).agg(F.sum("rows").alias("rows"))
        return counts.groupBy("person_id").agg(F.min(F.struct(-F.col("rows"), column)).getField(column).alias(column))

    record = rows.groupBy("person_id").agg(
        F.sort_array(F.collect_set("athlete_id")).alias("athlete_ids"), F.sort_array(F.collect_set("noc")).alias("nocs"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.min("born_from").alias("born_from"), F.max("born_to").alias("born_to"), F.sum("medals").alias("medal_count"))
    return record.join(most_frequent("name"), "person_id").join(most_frequent("sex"), "person_id").select(
        "person_id", "athlete_ids", "name", "sex", "nocs", "first_year", "last_year", "born_from", "born_to", "medal_count")


def rivalry_rank(entries: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10,
                 check_every: int = 6,
                 rounds_per_job: int = 2) -> DataFrame:
    """Link-analysis score of each code over who finished ahead of whom in shared medal events.

    In every (edition, event) each code has its best medal. A code passes its
    score to every code that beat it there, split by its number of such
    defeats (W); codes never beaten spread theirs over all codes, and every
    code receives (1 - damping)/N. The fixed point is reached by power
    iteration until the scores move less than `tolerance` in total over one
    round (checked every `check_every` rounds); the remaining error is then at
    most tolerance * damping / (1 - damping). Scores move less by the factor
    `damping` each round, so the rounds end. Each job runs `rounds_per_job`
    rounds before its result is checkpointed, which keeps the plan short.

    Per round, a code's share is summed per (event, level) slot and each code
    collects the slots below its own level in its events: two aggregations
    over the (event, code) rows, with no pairs of codes formed.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    best = (team_medal_rows(entries)
            .groupBy("games", "event", "noc").agg(F.max(medal_strength()).alias("level")))
    per_level = (best.groupBy("games", "event")
                 .agg(*[F.count_if(F.col("level") == lv).alias(f"_n{lv}") for lv in (1, 2, 3)],
                      F.count("*").alias("_rows")))
    beaten_by = (F.when(F.col("level") == 1, F.col("_n2") + F.col("_n3"))
                 .when(F.col("level") == 2, F.col("_n3")).otherwise(F.lit(0)))
    slots = best.join(per_level, ["games", "event"]).select(
        "games", "event", "noc", "level", beaten_by.alias("_beaten_by"))
    losses = slots.groupBy("noc").agg(F.sum("_beaten_by").alias("_out"))
    slots = slots.select("games", "event", "noc", "level").checkpoint()
    nodes = losses.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "noc string, score double")
    scores = nodes.select("noc", F.lit(1.0 / n).alias("score")).checkpoint()
    for round_no in count(1):
        share = nodes.join(scores, "noc").select(
            "noc", F.when(F.col("_out") > 0, F.col("score") / F.col("_out")).alias("_share"),
            F.when(F.col("_out") == 0, F.col("score")).alias("_idle"))
        idle = share.agg(F.coalesce(F.sum("_idle"), F.lit(0.0))).scalar()
        slot_sums = (slots.join(share, "noc")
                     .groupBy("games", "event")
                     .agg(F.coalesce(F.sum(F.when(F.col("level") == 1, F.col("_share"))),
                                     F.lit(0.0)).alias("_s1"),
                          F.coalesce(F.sum(F.when(F.col("level") == 2, F.col("_share"))),
                                     F.lit(0.0)).alias("_s2")))
        received = (slots.join(slot_sums, ["games", "event"])
                    .select("noc", F.when(F.col("level") == 3, F.col("_s1") + F.col("_s2"))
                            .when(F.col("level") == 2, F.col("_s1"))
                            .otherwise(F.lit(0.0)).alias("_in"))
                    .groupBy("noc").agg(F.sum("_in").alias("_in")))
        updated = (nodes.select("noc").join(received, "noc", "left")
                   .select("noc", (F.lit((1 - damping) / n)
                                   + damping * (F.coalesce("_in", F.lit(0.0)) + idle / n))
                           .alias("score")))
        if round_no % rounds_per_job:
            scores = updated
            continue
        updated = updated.checkpoint()
        if round_no % check_every == 0:
            moved = (updated.join(scores.withColumnRenamed("score", "_old"), "noc")
                     .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
            if moved < tolerance:
                return updated
        scores = updated

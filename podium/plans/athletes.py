"""Per-athlete analyses: careers, sports entered, identity conflicts, youngest medallists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import (colour_counts, edition_year, is_edition, is_medal,
                                      small_int, total_medals)
from podium.operators.ranking import top_ranks


def career_summary(entries: DataFrame) -> DataFrame:
    """One row per athlete: edition span, entries, sports and medals by colour.

    Name variants do not split an athlete: the only key is athlete_id. An
    athlete's editions and sports are few, so they are gathered as sets; distinct
    counts would copy every row.
    """
    return (entries.where(is_edition())
            .groupBy("athlete_id")
            .agg(F.min(edition_year()).alias("first_year"),
                 F.max(edition_year()).alias("last_year"),
                 F.size(F.collect_set("games")).cast("long").alias("editions"),
                 F.count("*").alias("entries"),
                 F.size(F.collect_set("sport")).cast("long").alias("sports"),
                 *colour_counts())
            .withColumn("medal_count", total_medals()))


def multi_sport_athletes(entries: DataFrame) -> DataFrame:
    """Athletes with rows in at least two distinct sports, with the sports in code-point order."""
    return (entries.where(is_edition() & F.col("sport").isNotNull())
            .groupBy("athlete_id")
            .agg(F.sort_array(F.collect_set("sport")).alias("sports"))
            .withColumn("sport_count", F.size("sports").cast("long"))
            .where(F.col("sport_count") >= 2)
            .select("athlete_id", "sport_count", "sports"))


def longest_careers(entries: DataFrame, k: int = 10) -> DataFrame:
    """Athletes in the k best ranks of span between first and last edition, ties kept."""
    spans = (entries.where(is_edition())
             .groupBy("athlete_id")
             .agg(F.min(edition_year()).alias("first_year"),
                  F.max(edition_year()).alias("last_year"))
             .withColumn("span_years", F.col("last_year") - F.col("first_year")))
    return top_ranks(spans, "span_years", k).select(
        "athlete_id", "first_year", "last_year", "span_years", "rank")


def identity_conflicts(entries: DataFrame) -> DataFrame:
    """Athlete ids recorded with more than one name spelling or more than one sex."""
    return (entries.where(is_edition())
            .groupBy("athlete_id")
            .agg(F.sort_array(F.collect_set("name")).alias("names"),
                 F.sort_array(F.collect_set("sex")).alias("sexes"))
            .where((F.size("names") > 1) | (F.size("sexes") > 1)))


def youngest_medalists(entries: DataFrame) -> DataFrame:
    """Per sport, the distinct medal entries at the sport's lowest known age.

    The lowest age is aggregated per sport first and joined back on
    (sport, age), so a sport holding most of the rows is never gathered into
    one window partition.
    """
    medals = (entries.where(is_edition() & is_medal() & F.col("sport").isNotNull())
              .withColumn("age", small_int("age"))
              .where(F.col("age").isNotNull()))
    youngest = medals.groupBy("sport").agg(F.min("age").alias("age"))
    return (medals.join(youngest, ["sport", "age"], "left_semi")
            .select("sport", "athlete_id", "name", "age", "games", "event", "medal")
            .distinct())


def age_at_first_medal(entries: DataFrame) -> DataFrame:
    """Each medallist's first medal edition (by year, Summer before Winter) and age there.

    `age` is the youngest known age among the athlete's medal rows at that
    edition, null when none is known.
    """
    medals = (entries.where(is_edition() & is_medal())
              .select("athlete_id", "games", small_int("age").alias("age")))
    per_games = medals.groupBy("athlete_id", "games").agg(F.min("age").alias("age"))
    return (per_games.groupBy("athlete_id")
            .agg(F.min("games").alias("first_medal_games"),
                 F.min_by("age", "games").alias("age")))


VALID_GAMES_SQL = "regexp_full_match(games, '[0-9]{4} (Summer|Winter)')"

CAREER_SUMMARY_SQL = f"""
SELECT athlete_id,
  min(CAST(substr(games, 1, 4) AS INTEGER)) AS first_year,
  max(CAST(substr(games, 1, 4) AS INTEGER)) AS last_year,
  count(DISTINCT games) AS editions, count(*) AS entries, count(DISTINCT sport) AS sports,
  count(*) FILTER (WHERE medal = 'Gold') AS gold_count,
  count(*) FILTER (WHERE medal = 'Silver') AS silver_count,
  count(*) FILTER (WHERE medal = 'Bronze') AS bronze_count,
  count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_count
FROM athlete_entries WHERE {VALID_GAMES_SQL} GROUP BY athlete_id
"""

MULTI_SPORT_ATHLETES_SQL = f"""
SELECT athlete_id, count(DISTINCT sport) AS sport_count, list_sort(list(DISTINCT sport)) AS sports
FROM athlete_entries WHERE {VALID_GAMES_SQL} AND sport IS NOT NULL
GROUP BY athlete_id HAVING count(DISTINCT sport) >= 2
"""

LONGEST_CAREERS_SQL = f"""
WITH s AS (
  SELECT athlete_id, min(CAST(substr(games, 1, 4) AS INTEGER)) AS first_year,
         max(CAST(substr(games, 1, 4) AS INTEGER)) AS last_year
  FROM athlete_entries WHERE {VALID_GAMES_SQL} GROUP BY athlete_id),
r AS (SELECT *, last_year - first_year AS span_years,
        CAST(rank() OVER (ORDER BY last_year - first_year DESC) AS INTEGER) AS rank FROM s)
SELECT athlete_id, first_year, last_year, span_years, rank FROM r WHERE rank <= 10
"""

IDENTITY_CONFLICTS_SQL = f"""
SELECT athlete_id,
  list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
  list_sort(list(DISTINCT sex) FILTER (WHERE sex IS NOT NULL)) AS sexes
FROM athlete_entries WHERE {VALID_GAMES_SQL} GROUP BY athlete_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT sex) > 1
"""

YOUNGEST_MEDALISTS_SQL = f"""
WITH m AS (
  SELECT sport, athlete_id, name, CAST(age AS INTEGER) AS age, games, event, medal
  FROM athlete_entries
  WHERE {VALID_GAMES_SQL} AND medal IN ('Gold', 'Silver', 'Bronze') AND sport IS NOT NULL
    AND regexp_full_match(age, '[0-9]{{1,3}}'))
SELECT DISTINCT m.* FROM m JOIN (SELECT sport, min(age) AS age FROM m GROUP BY sport) y
  ON m.sport = y.sport AND m.age = y.age
"""

AGE_AT_FIRST_MEDAL_SQL = f"""
WITH m AS (
  SELECT athlete_id, games,
         min(CASE WHEN regexp_full_match(age, '[0-9]{{1,3}}') THEN CAST(age AS INTEGER) END) AS age
  FROM athlete_entries
  WHERE {VALID_GAMES_SQL} AND medal IN ('Gold', 'Silver', 'Bronze')
  GROUP BY athlete_id, games)
SELECT m.athlete_id, m.games AS first_medal_games, m.age
FROM m JOIN (SELECT athlete_id, min(games) AS games FROM m GROUP BY athlete_id) f
  ON m.athlete_id = f.athlete_id AND m.games = f.games
"""

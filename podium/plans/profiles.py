"""Profiles of sports, events and editions: ages, body mass, team sizes, hosts, spans.

All read well-formed editions only. Distributions are computed from per-value
histograms (one row per sport and age), so the exact median needs no sort of
raw rows and a sport holding most of the rows costs only its histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import decimal_value, is_edition, is_medal, small_int


def known_ages(entries: DataFrame) -> DataFrame:
    """(sport, age) of well-formed edition rows with a sport and a known age."""
    return (entries.where(is_edition() & F.col("sport").isNotNull())
            .select("sport", small_int("age").alias("age"))
            .where(F.col("age").isNotNull()))


def age_histogram(entries: DataFrame) -> DataFrame:
    """Rows per (sport, age): at most a thousand rows per sport whatever the input size."""
    return known_ages(entries).groupBy("sport", "age").agg(F.count("*").alias("_rows"))


def age_stats_by_sport(entries: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and exact median of known ages per sport.

    The median is the smallest age whose cumulative share of rows reaches one
    half, read off the running total of the histogram.
    """
    hist = age_histogram(entries)
    by_sport = Window.partitionBy("sport")
    running = by_sport.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_share = (hist.withColumn("_total", F.sum("_rows").over(by_sport))
                  .withColumn("_upto", F.sum("_rows").over(running)))
    return (with_share.groupBy("sport")
            .agg(F.sum("_rows").alias("age_rows"),
                 F.min("age").alias("min_age"),
                 F.max("age").alias("max_age"),
                 (F.sum(F.col("age") * F.col("_rows")) / F.sum("_rows")).alias("mean_age"),
                 F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col("age")))
                 .alias("median_age")))


def bmi_by_sport(entries: DataFrame) -> DataFrame:
    """Mean body-mass index per (sport, sex) over rows with a known height and weight."""
    height = small_int("height")
    weight = decimal_value("weight")
    rows = (entries.where(is_edition() & F.col("sex").isin("M", "F") & F.col("sport").isNotNull())
            .select("sport", "sex", height.alias("_h"), weight.alias("_w"))
            .where((F.col("_h") > 0) & F.col("_w").isNotNull()))
    bmi = F.col("_w") / F.pow(F.col("_h") / 100.0, 2)
    return rows.groupBy("sport", "sex").agg(F.count("*").alias("rows"), F.avg(bmi).alias("mean_bmi"))


def team_size_per_event(entries: DataFrame) -> DataFrame:
    """Distinct athletes and medal rows per team in each event of each edition."""
    return (entries.where(is_edition() & F.col("event").isNotNull() & F.col("noc").isNotNull()
                          & F.col("team").isNotNull())
            .groupBy("games", "event", "noc", "team")
            .agg(F.count_distinct("athlete_id").alias("athlete_count"),
                 F.count_if(is_medal()).alias("medal_rows")))


def female_share_by_games(entries: DataFrame) -> DataFrame:
    """Distinct female and male athletes per edition and the female share."""
    rows = entries.where(is_edition() & F.col("sex").isin("M", "F"))
    counts = rows.groupBy("games").agg(
        F.count_distinct(F.when(F.col("sex") == "F", F.col("athlete_id"))).alias("female_athletes"),
        F.count_distinct(F.when(F.col("sex") == "M", F.col("athlete_id"))).alias("male_athletes"))
    return counts.withColumn(
        "female_share",
        F.col("female_athletes") / (F.col("female_athletes") + F.col("male_athletes")))


def host_city_per_games(entries: DataFrame) -> DataFrame:
    """Rows per (edition, city); an edition with more than one row has conflicting cities."""
    return (entries.where(is_edition() & F.col("city").isNotNull())
            .groupBy("games", "city").agg(F.count("*").alias("row_count")))


def sport_first_last_games(entries: DataFrame) -> DataFrame:
    """First and last edition of each sport and the number of editions featuring it.

    Well-formed labels sort by year and then Summer before Winter, so the
    smallest and largest label are the first and last editions.
    """
    return (entries.where(is_edition() & F.col("sport").isNotNull())
            .groupBy("sport")
            .agg(F.min("games").alias("first_games"), F.max("games").alias("last_games"),
                 F.count_distinct("games").alias("games_count")))


VALID_GAMES_SQL = "regexp_full_match(games, '[0-9]{4} (Summer|Winter)')"

AGE_STATS_BY_SPORT_SQL = f"""
WITH a AS (
  SELECT sport, CAST(age AS INTEGER) AS age FROM athlete_entries
  WHERE {VALID_GAMES_SQL} AND sport IS NOT NULL AND regexp_full_match(age, '[0-9]{{1,3}}')),
r AS (SELECT sport, age, row_number() OVER (PARTITION BY sport ORDER BY age) AS rn,
             count(*) OVER (PARTITION BY sport) AS n FROM a)
SELECT sport, count(*) AS age_rows, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, min(age) FILTER (WHERE rn * 2 >= n) AS median_age
FROM r GROUP BY sport
"""

BMI_BY_SPORT_SQL = f"""
WITH b AS (
  SELECT sport, sex, CAST(height AS INTEGER) AS h, CAST(weight AS DOUBLE) AS w
  FROM athlete_entries
  WHERE {VALID_GAMES_SQL} AND sex IN ('M', 'F') AND sport IS NOT NULL
    AND regexp_full_match(height, '[0-9]{{1,3}}')
    AND regexp_full_match(weight, '[0-9]+(\\.[0-9]+)?'))
SELECT sport, sex, count(*) AS rows, avg(w / pow(h / 100.0, 2)) AS mean_bmi
FROM b WHERE h > 0 GROUP BY sport, sex
"""

TEAM_SIZE_PER_EVENT_SQL = f"""
SELECT games, event, noc, team, count(DISTINCT athlete_id) AS athlete_count,
  count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows
FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND event IS NOT NULL AND noc IS NOT NULL AND team IS NOT NULL
GROUP BY games, event, noc, team
"""

FEMALE_SHARE_BY_GAMES_SQL = f"""
WITH c AS (
  SELECT games, count(DISTINCT athlete_id) FILTER (WHERE sex = 'F') AS female_athletes,
         count(DISTINCT athlete_id) FILTER (WHERE sex = 'M') AS male_athletes
  FROM athlete_entries WHERE {VALID_GAMES_SQL} AND sex IN ('M', 'F') GROUP BY games)
SELECT *, female_athletes / (female_athletes + male_athletes) AS female_share FROM c
"""

HOST_CITY_PER_GAMES_SQL = f"""
SELECT games, city, count(*) AS row_count FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND city IS NOT NULL GROUP BY games, city
"""

SPORT_FIRST_LAST_GAMES_SQL = f"""
SELECT sport, min(games) AS first_games, max(games) AS last_games,
       count(DISTINCT games) AS games_count
FROM athlete_entries WHERE {VALID_GAMES_SQL} AND sport IS NOT NULL GROUP BY sport
"""

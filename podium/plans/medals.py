"""Medal tables and rankings beyond the twenty questions.

All start from medal rows of well-formed editions, where each row is one medal
(a team win counts once per member). Per-code windows run on aggregated rows
(one per code and edition), never on raw entry rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import (COLOUR_COUNT_COLUMNS, colour_counts, edition_season,
                                      edition_year, is_edition, is_medal, total_medals)
from podium.operators.tally import medal_tally
from podium.plans.stated import medal_table_by_games, region_of_code


def _edition_medals(entries: DataFrame) -> DataFrame:
    return entries.where(is_edition() & is_medal() & F.col("noc").isNotNull())


def medal_table_rollup(entries: DataFrame) -> DataFrame:
    """Medal counts per (season, code), with season subtotals and a grand total.

    One ROLLUP aggregate computes all three levels from the same partial counts.
    """
    rolled = (_edition_medals(entries)
              .withColumn("season", edition_season())
              .rollup("season", "noc")
              .agg(F.grouping_id().alias("_level"), *colour_counts()))
    level = (F.when(F.col("_level") == 0, "noc").when(F.col("_level") == 1, "season")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "season", "noc", *COLOUR_COUNT_COLUMNS)


def noc_rank_per_games(entries: DataFrame) -> DataFrame:
    """Rank of each medal-winning code within its edition by total medals; ties share a rank."""
    totals = (medal_table_by_games(entries).where(F.col("noc").isNotNull())
              .select("games", "noc", total_medals().alias("medal_count")))
    order = Window.partitionBy("games").orderBy(F.desc("medal_count"))
    return totals.withColumn("rank", F.rank().over(order))


def cumulative_medals_by_noc(entries: DataFrame) -> DataFrame:
    """Running total of each code's medals over its editions in time order.

    Well-formed edition labels sort by year and then Summer before Winter, so
    the label itself orders the editions.
    """
    per_games = (medal_table_by_games(entries).where(F.col("noc").isNotNull())
                 .select("noc", "games", total_medals().alias("medal_count")))
    running = (Window.partitionBy("noc").orderBy("games")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_games.withColumn("cumulative_count", F.sum("medal_count").over(running))


def noc_medal_trend(entries: DataFrame) -> DataFrame:
    """Each code's medals per edition attended and the change from its previous edition of the season."""
    per_games = (entries.where(is_edition() & F.col("noc").isNotNull())
                 .groupBy("noc", "games")
                 .agg(F.count_if(is_medal()).alias("medal_count")))
    previous = Window.partitionBy("noc", edition_season()).orderBy("games")
    return (per_games
            .withColumn("previous_games", F.lag("games").over(previous))
            .withColumn("change", F.col("medal_count") - F.lag("medal_count").over(previous)))


def medal_table_by_sport(entries: DataFrame) -> DataFrame:
    """Medals by colour per sport and code."""
    return medal_tally(_edition_medals(entries).where(F.col("sport").isNotNull()),
                       ["sport", "noc"])


def noc_sport_specialisation(entries: DataFrame) -> DataFrame:
    """Per code, the sports that brought it most medals and their share of its medals."""
    per_sport = medal_table_by_sport(entries).select(
        "noc", "sport", total_medals().alias("medal_count"))
    by_code = Window.partitionBy("noc")
    return (per_sport
            .withColumn("_best", F.max("medal_count").over(by_code))
            .withColumn("_total", F.sum("medal_count").over(by_code))
            .where(F.col("medal_count") == F.col("_best"))
            .select("noc", "sport", "medal_count",
                    (F.col("medal_count") / F.col("_total")).alias("share")))


def event_medal_counts(entries: DataFrame) -> DataFrame:
    """Rows and medals by colour per (edition, event)."""
    return (entries.where(is_edition() & F.col("event").isNotNull())
            .groupBy("games", "event")
            .agg(F.count("*").alias("entries"), *colour_counts()))


def medal_rate_by_noc(entries: DataFrame) -> DataFrame:
    """Share of each code's entry rows that won a medal."""
    return (entries.where(is_edition() & F.col("noc").isNotNull())
            .groupBy("noc")
            .agg(F.count("*").alias("entries"), F.count_if(is_medal()).alias("medal_rows"))
            .withColumn("medal_rate", F.col("medal_rows") / F.col("entries")))


def host_advantage_by_noc(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Medal rate of each code at the editions it hosted against its rate elsewhere."""
    per_games = (entries.where(is_edition() & F.col("noc").isNotNull())
                 .groupBy("noc", "games")
                 .agg(F.count("*").alias("entries"), F.count_if(is_medal()).alias("medals")))
    hosted = hosts.select(F.col("host_noc").alias("noc"), "games", F.lit(True).alias("home")).distinct()
    at_home = F.coalesce("home", F.lit(False))
    total = lambda column, rows: F.sum(F.when(rows, F.col(column)).otherwise(0))
    return (per_games.join(hosted, ["noc", "games"], "left")
            .groupBy("noc")
            .agg(F.count_if(at_home).alias("home_games"),
                 total("entries", at_home).alias("home_entries"), total("medals", at_home).alias("home_medals"),
                 total("entries", ~at_home).alias("away_entries"), total("medals", ~at_home).alias("away_medals"))
            .where("home_games > 0")
            .withColumns({"home_rate": F.col("home_medals") / F.col("home_entries"),
                          "away_rate": F.try_divide("away_medals", "away_entries")})
            .select("noc", "home_games", "home_entries", "home_medals", "home_rate", "away_entries", "away_medals",
                    "away_rate", (F.col("home_rate") - F.col("away_rate")).alias("advantage")))


def first_medal_per_noc(entries: DataFrame) -> DataFrame:
    """The earliest edition at which each code won a medal, with the medals won there."""
    per_games = (_edition_medals(entries).groupBy("noc", "games")
                 .agg(F.count("*").alias("medal_count")))
    return (per_games.groupBy("noc")
            .agg(F.min("games").alias("games"),
                 F.min_by("medal_count", "games").alias("medal_count"))
            .select("noc", "games", edition_year().alias("year"), "medal_count"))


def region_medal_table(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Medal table by region; codes sharing a region merge, unmapped codes stand alone.

    Codes are tallied before the lookup join, so the join sees one row per code.
    """
    per_code = medal_tally(_edition_medals(entries), ["noc"])
    return (region_of_code(per_code, lookup)
            .groupBy("region")
            .agg(*[F.sum(c).alias(c) for c in COLOUR_COUNT_COLUMNS])
            .withColumn("total_count", total_medals()))


def medal_streaks(entries: DataFrame) -> DataFrame:
    """Per code and season, the longest run of consecutive editions with at least one medal.

    Editions of a season are numbered in time order (a window over the few
    distinct editions); a code's medal editions minus their own running
    number give one value per unbroken run, which a grouping then measures.
    Ties between runs of equal length go to the earliest. Every window here
    runs on distinct editions or on one code's editions, never on raw rows.
    """
    held = (entries.where(is_edition()).select("games").distinct()
            .withColumn("season", edition_season()))
    numbered = held.withColumn(
        "_edition_no", F.row_number().over(Window.partitionBy("season").orderBy("games")))
    won = (_edition_medals(entries).select("noc", "games").distinct()
           .join(numbered, "games"))
    by_code = Window.partitionBy("noc", "season").orderBy("_edition_no")
    runs = (won.withColumn("_run", F.col("_edition_no") - F.row_number().over(by_code))
            .groupBy("noc", "season", "_run")
            .agg(F.count("*").alias("streak_editions"),
                 F.min("games").alias("first_games"), F.max("games").alias("last_games")))
    best = Window.partitionBy("noc", "season").orderBy(F.desc("streak_editions"),
                                                      F.asc("first_games"))
    return (runs.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1)
            .select("noc", "season", "streak_editions", "first_games", "last_games"))


def medal_share_by_games(entries: DataFrame) -> DataFrame:
    """Each code's medals at an edition and its share of all medals awarded there.

    The edition total is a window over the edition's tallied codes, so it
    runs on one row per code, never on raw entry rows.
    """
    totals = (medal_table_by_games(entries).where(F.col("noc").isNotNull())
              .select("games", "noc", total_medals().alias("medal_count")))
    edition_total = F.sum("medal_count").over(Window.partitionBy("games"))
    return totals.withColumn("medal_share", F.col("medal_count") / edition_total)


def official_standings(merged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Medal standings of each edition as officials count them, from corrected entries.

    A team's medal counts once, however many athletes hold it. Codes rank by gold,
    then silver, then bronze, and share a rank if all three are equal.
    """
    won = merged.where(F.col("medal").isNotNull() & F.col("noc").isNotNull()).select("games", "event", "noc", "medal").distinct()
    regions = lookup.groupBy("noc").agg(F.min("region").alias("region"))
    order = Window.partitionBy("games").orderBy(*map(F.desc, COLOUR_COUNT_COLUMNS))
    return (won.groupBy("games", "noc").agg(*colour_counts()).join(regions, "noc", "left")
            .select("games", "noc", "region", *COLOUR_COUNT_COLUMNS, F.rank().over(order).alias("rank")))


VALID_GAMES_SQL = "regexp_full_match(games, '[0-9]{4} (Summer|Winter)')"

_COUNTS_SQL = """
  count(*) FILTER (WHERE medal = 'Gold') AS gold_count,
  count(*) FILTER (WHERE medal = 'Silver') AS silver_count,
  count(*) FILTER (WHERE medal = 'Bronze') AS bronze_count"""

_EDITION_MEDALS_SQL = f"""
  {VALID_GAMES_SQL} AND medal IN ('Gold', 'Silver', 'Bronze') AND noc IS NOT NULL"""

MEDAL_TABLE_ROLLUP_SQL = f"""
SELECT CASE grouping(season, noc) WHEN 0 THEN 'noc' WHEN 1 THEN 'season' ELSE 'all' END AS level,
  season, noc, {_COUNTS_SQL}
FROM (SELECT * EXCLUDE (season), split_part(games, ' ', 2) AS season
      FROM athlete_entries WHERE {_EDITION_MEDALS_SQL})
GROUP BY ROLLUP (season, noc)
"""

NOC_RANK_PER_GAMES_SQL = f"""
WITH t AS (SELECT games, noc, count(*) AS medal_count FROM athlete_entries
           WHERE {_EDITION_MEDALS_SQL} GROUP BY games, noc)
SELECT *, CAST(rank() OVER (PARTITION BY games ORDER BY medal_count DESC) AS INTEGER) AS rank FROM t
"""

CUMULATIVE_MEDALS_BY_NOC_SQL = f"""
WITH t AS (SELECT noc, games, count(*) AS medal_count FROM athlete_entries
           WHERE {_EDITION_MEDALS_SQL} GROUP BY noc, games)
SELECT *, sum(medal_count) OVER (PARTITION BY noc ORDER BY CAST(substr(games, 1, 4) AS INTEGER),
                                 split_part(games, ' ', 2)) AS cumulative_count FROM t
"""

NOC_MEDAL_TREND_SQL = f"""
WITH t AS (
  SELECT noc, games, count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_count
  FROM athlete_entries WHERE {VALID_GAMES_SQL} AND noc IS NOT NULL GROUP BY noc, games)
SELECT noc, games, medal_count,
  lag(games) OVER w AS previous_games,
  medal_count - lag(medal_count) OVER w AS change
FROM t WINDOW w AS (PARTITION BY noc, split_part(games, ' ', 2) ORDER BY games)
"""

MEDAL_TABLE_BY_SPORT_SQL = f"""
SELECT sport, noc, {_COUNTS_SQL} FROM athlete_entries
WHERE {_EDITION_MEDALS_SQL} AND sport IS NOT NULL GROUP BY sport, noc
"""

NOC_SPORT_SPECIALISATION_SQL = f"""
WITH t AS (SELECT noc, sport, count(*) AS medal_count FROM athlete_entries
           WHERE {_EDITION_MEDALS_SQL} AND sport IS NOT NULL GROUP BY noc, sport),
m AS (SELECT *, max(medal_count) OVER (PARTITION BY noc) AS best,
             sum(medal_count) OVER (PARTITION BY noc) AS total FROM t)
SELECT noc, sport, medal_count, medal_count / total AS share FROM m WHERE medal_count = best
"""

EVENT_MEDAL_COUNTS_SQL = f"""
SELECT games, event, count(*) AS entries, {_COUNTS_SQL} FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND event IS NOT NULL GROUP BY games, event
"""

MEDAL_RATE_BY_NOC_SQL = f"""
SELECT noc, count(*) AS entries,
  count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
  count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) / count(*) AS medal_rate
FROM athlete_entries WHERE {VALID_GAMES_SQL} AND noc IS NOT NULL GROUP BY noc
"""

FIRST_MEDAL_PER_NOC_SQL = f"""
WITH t AS (SELECT noc, games, count(*) AS medal_count FROM athlete_entries
           WHERE {_EDITION_MEDALS_SQL} GROUP BY noc, games),
r AS (SELECT *, row_number() OVER (PARTITION BY noc ORDER BY CAST(substr(games, 1, 4) AS INTEGER),
                                    split_part(games, ' ', 2)) AS rn FROM t)
SELECT noc, games, CAST(substr(games, 1, 4) AS INTEGER) AS year, medal_count FROM r WHERE rn = 1
"""

REGION_MEDAL_TABLE_SQL = f"""
WITH t AS (
  SELECT CASE WHEN l.noc IS NOT NULL THEN l.region ELSE e.noc END AS region, e.medal
  FROM athlete_entries e LEFT JOIN noc_lookup l ON e.noc = l.noc
  WHERE {VALID_GAMES_SQL} AND e.medal IN ('Gold', 'Silver', 'Bronze') AND e.noc IS NOT NULL)
SELECT region, {_COUNTS_SQL}, count(*) AS total_count FROM t GROUP BY region
"""

MEDAL_STREAKS_SQL = f"""
WITH held AS (
  SELECT games, split_part(games, ' ', 2) AS season,
         row_number() OVER (PARTITION BY split_part(games, ' ', 2) ORDER BY games) AS n
  FROM (SELECT DISTINCT games FROM athlete_entries WHERE {VALID_GAMES_SQL})),
won AS (
  SELECT DISTINCT e.noc, e.games, h.season, h.n FROM athlete_entries e JOIN held h USING (games)
  WHERE {_EDITION_MEDALS_SQL}),
runs AS (
  SELECT noc, season, n - row_number() OVER (PARTITION BY noc, season ORDER BY n) AS run,
         games FROM won),
lengths AS (
  SELECT noc, season, count(*) AS streak_editions, min(games) AS first_games,
         max(games) AS last_games FROM runs GROUP BY noc, season, run)
SELECT noc, season, streak_editions, first_games, last_games FROM (
  SELECT *, row_number() OVER (PARTITION BY noc, season
                               ORDER BY streak_editions DESC, first_games) AS r FROM lengths)
WHERE r = 1
"""

MEDAL_SHARE_BY_GAMES_SQL = f"""
WITH t AS (SELECT games, noc, count(*) AS medal_count FROM athlete_entries
           WHERE {_EDITION_MEDALS_SQL} GROUP BY games, noc)
SELECT *, medal_count / sum(medal_count) OVER (PARTITION BY games) AS medal_share FROM t
"""

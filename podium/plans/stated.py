"""The competition questions as they are worded, over well-formed editions only.

An edition is a games label `<four digits> <Summer|Winter>`; labels left by
shifted rows are ignored. Ties are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import (COLOUR_COUNT_COLUMNS, edition_year, is_edition, is_medal,
                                      total_medals)
from podium.operators.coverage import keys_covering_all
from podium.operators.ranking import at_maximum, leaders_per_group
from podium.operators.tally import medal_tally


def editions(entries: DataFrame) -> DataFrame:
    """Entry rows of well-formed editions."""
    return entries.where(is_edition())


def games_count(entries: DataFrame) -> DataFrame:
    """Question 1 as worded: the number of editions held."""
    return editions(entries).agg(F.count_distinct("games").alias("games_count"))


def region_of_code(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds `region`: the lookup region of the exact code, or the code when it has no row.

    The lookup has one row per code and does not grow with the facts; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    shuffles both sides otherwise. Callers aggregate the facts to distinct
    codes first, so the join sees few rows either way.
    """
    regions = lookup.select("noc", F.col("region").alias("_region"), F.lit(True).alias("_known"))
    return (pairs.join(regions, "noc", "left")
            .withColumn("region", F.when(F.col("_known"), F.col("_region")).otherwise(F.col("noc")))
            .drop("_region", "_known"))


def nations_per_games(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Question 3 as worded: distinct codes and regions at each edition."""
    pairs = (editions(entries).where(F.col("noc").isNotNull())
             .select("games", "noc").distinct())
    return (region_of_code(pairs, lookup)
            .groupBy("games")
            .agg(F.count_distinct("noc").alias("noc_count"),
                 F.count_distinct("region").alias("region_count")))


def year_nation_extremes(entries: DataFrame) -> DataFrame:
    """Question 4 as worded: years with most and fewest distinct codes, ties kept.

    Summer and Winter of one year merge. A year at both extremes is tagged twice.
    """
    counts = (editions(entries).where(F.col("noc").isNotNull())
              .groupBy(edition_year().alias("year"))
              .agg(F.count_distinct("noc").alias("noc_count")))
    bounds = counts.select(F.struct(F.max("noc_count").alias("hi"),
                                    F.min("noc_count").alias("lo"))).scalar()
    tags = F.array(F.when(F.col("noc_count") == bounds.getField("hi"), F.lit("highest")),
                   F.when(F.col("noc_count") == bounds.getField("lo"), F.lit("lowest")))
    return counts.select(F.explode(F.array_compact(tags)).alias("extreme"), "year", "noc_count")


def nocs_in_all_games(entries: DataFrame) -> DataFrame:
    """Question 5 as worded: codes present at every edition."""
    held = editions(entries)
    pairs = held.where(F.col("noc").isNotNull()).select("noc", "games")
    return keys_covering_all(pairs, "noc", "games", held.select("games"), "games_count")


def sports_in_all_seasons(entries: DataFrame, season: str = "Summer") -> DataFrame:
    """Question 6 as worded: sports present at every edition of one season."""
    held = entries.where(F.col("games").rlike(rf"^[0-9]{{4}} {season}\z"))
    pairs = held.where(F.col("sport").isNotNull()).select("sport", "games")
    return keys_covering_all(pairs, "sport", "games", held.select("games"), "games_count")


def single_games_sports(entries: DataFrame) -> DataFrame:
    """Question 7 as worded: sports held at exactly one edition, with that edition."""
    return (editions(entries).where(F.col("sport").isNotNull())
            .groupBy("sport")
            .agg(F.count_distinct("games").alias("_editions"), F.min("games").alias("games"))
            .where(F.col("_editions") == 1)
            .select("sport", "games"))


def sports_per_games(entries: DataFrame) -> DataFrame:
    """Question 8 as worded: distinct sports at each edition."""
    return editions(entries).groupBy("games").agg(F.count_distinct("sport").alias("sport_count"))


def sex_athlete_ratio(entries: DataFrame) -> DataFrame:
    """Question 10 as worded: distinct male athletes per distinct female athlete."""
    # One row per athlete first: several distinct counts side by side would copy every row for each.
    athletes = (editions(entries).where(F.col("athlete_id").isNotNull()).groupBy("athlete_id")
                .agg(F.bool_or(F.col("sex") == "M").alias("male"), F.bool_or(F.col("sex") == "F").alias("female")))
    counts = athletes.agg(F.count_if("male").alias("male_count"), F.count_if("female").alias("female_count"))
    return counts.withColumn(
        "ratio", F.when(F.col("female_count") > 0,
                        F.col("male_count").cast("double") / F.col("female_count")))


def medal_table_by_games(entries: DataFrame) -> DataFrame:
    """Question 15 as worded: medals by colour per code at each edition."""
    return medal_tally(editions(entries), ["games", "noc"])


def _colour_leader_candidates(entries: DataFrame, with_total: bool) -> DataFrame:
    table = medal_table_by_games(entries).where(F.col("noc").isNotNull())
    values = list(COLOUR_COUNT_COLUMNS)
    if with_total:
        table = table.withColumn("total_count", total_medals())
        values.append("total_count")
    long = table.unpivot(["games", "noc"], values, "category", "medal_count")
    return long.withColumn("category", F.regexp_replace("category", "_count$", ""))


def games_colour_leaders(entries: DataFrame) -> DataFrame:
    """Question 16 as worded: per edition, the codes with most gold, silver and bronze."""
    return leaders_per_group(_colour_leader_candidates(entries, False),
                             ["games", "category"], "medal_count").select(
        "games", "category", "noc", "medal_count")


def games_overall_leaders(entries: DataFrame) -> DataFrame:
    """Question 17 as worded: the colour leaders plus the leaders in total medals."""
    return leaders_per_group(_colour_leader_candidates(entries, True),
                             ["games", "category"], "medal_count").select(
        "games", "category", "noc", "medal_count")


def no_gold_any_medal(entries: DataFrame) -> DataFrame:
    """Question 18 as worded: codes with silver or bronze but never gold."""
    return medal_tally(entries, ["noc"]).where(F.col("gold_count") == 0)


def noc_best_sport(entries: DataFrame, noc: str = "IND") -> DataFrame:
    """Question 19 as worded: the sports where a code won most medals, ties kept."""
    counts = (editions(entries)
              .where(is_medal() & (F.col("noc") == noc) & F.col("sport").isNotNull())
              .groupBy("sport").agg(F.count("*").alias("medal_count")))
    return at_maximum(counts, "medal_count").select(
        F.lit(noc).alias("noc"), "sport", "medal_count")


# Oracle SQL over the landed tables, at the default parameters.

VALID_GAMES_SQL = "regexp_full_match(games, '[0-9]{4} (Summer|Winter)')"

GAMES_COUNT_SQL = f"""
SELECT count(DISTINCT games) AS games_count FROM athlete_entries WHERE {VALID_GAMES_SQL}
"""

NATIONS_PER_GAMES_SQL = f"""
SELECT e.games, count(DISTINCT e.noc) AS noc_count,
       count(DISTINCT CASE WHEN l.noc IS NOT NULL THEN l.region ELSE e.noc END) AS region_count
FROM athlete_entries e LEFT JOIN noc_lookup l ON e.noc = l.noc
WHERE {VALID_GAMES_SQL} AND e.noc IS NOT NULL
GROUP BY e.games
"""

YEAR_NATION_EXTREMES_SQL = f"""
WITH c AS (
  SELECT CAST(substr(games, 1, 4) AS INTEGER) AS year, count(DISTINCT noc) AS noc_count
  FROM athlete_entries WHERE {VALID_GAMES_SQL} AND noc IS NOT NULL GROUP BY 1)
SELECT 'highest' AS extreme, year, noc_count FROM c WHERE noc_count = (SELECT max(noc_count) FROM c)
UNION ALL
SELECT 'lowest' AS extreme, year, noc_count FROM c WHERE noc_count = (SELECT min(noc_count) FROM c)
"""

NOCS_IN_ALL_GAMES_SQL = f"""
SELECT noc, count(DISTINCT games) AS games_count FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND noc IS NOT NULL GROUP BY noc
HAVING count(DISTINCT games) =
  (SELECT count(DISTINCT games) FROM athlete_entries WHERE {VALID_GAMES_SQL})
"""

SPORTS_IN_ALL_SUMMERS_SQL = """
SELECT sport, count(DISTINCT games) AS games_count FROM athlete_entries
WHERE regexp_full_match(games, '[0-9]{4} Summer') AND sport IS NOT NULL GROUP BY sport
HAVING count(DISTINCT games) =
  (SELECT count(DISTINCT games) FROM athlete_entries WHERE regexp_full_match(games, '[0-9]{4} Summer'))
"""

SINGLE_GAMES_SPORTS_SQL = f"""
SELECT sport, min(games) AS games FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND sport IS NOT NULL GROUP BY sport
HAVING count(DISTINCT games) = 1
"""

SPORTS_PER_GAMES_SQL = f"""
SELECT games, count(DISTINCT sport) AS sport_count FROM athlete_entries
WHERE {VALID_GAMES_SQL} GROUP BY games
"""

SEX_ATHLETE_RATIO_SQL = f"""
WITH c AS (
  SELECT count(DISTINCT CASE WHEN sex = 'M' THEN athlete_id END) AS male_count,
         count(DISTINCT CASE WHEN sex = 'F' THEN athlete_id END) AS female_count
  FROM athlete_entries WHERE {VALID_GAMES_SQL})
SELECT male_count, female_count,
       CASE WHEN female_count > 0 THEN male_count / female_count END AS ratio FROM c
"""

MEDAL_TABLE_BY_GAMES_SQL = f"""
SELECT games, noc,
  count(*) FILTER (WHERE medal = 'Gold') AS gold_count,
  count(*) FILTER (WHERE medal = 'Silver') AS silver_count,
  count(*) FILTER (WHERE medal = 'Bronze') AS bronze_count
FROM athlete_entries
WHERE {VALID_GAMES_SQL} AND medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY games, noc
"""

_LEADERS_SQL = f"""
WITH t AS (SELECT * FROM ({MEDAL_TABLE_BY_GAMES_SQL}) WHERE noc IS NOT NULL),
l AS (
  SELECT games, 'gold' AS category, noc, gold_count AS medal_count FROM t
  UNION ALL SELECT games, 'silver', noc, silver_count FROM t
  UNION ALL SELECT games, 'bronze', noc, bronze_count FROM t
  {{total}}),
m AS (SELECT *, max(medal_count) OVER (PARTITION BY games, category) AS best FROM l)
SELECT games, category, noc, medal_count FROM m WHERE medal_count = best AND medal_count > 0
"""

GAMES_COLOUR_LEADERS_SQL = _LEADERS_SQL.replace("{total}", "")

GAMES_OVERALL_LEADERS_SQL = _LEADERS_SQL.replace(
    "{total}",
    "UNION ALL SELECT games, 'total', noc, gold_count + silver_count + bronze_count FROM t")

NO_GOLD_ANY_MEDAL_SQL = """
SELECT noc,
  count(*) FILTER (WHERE medal = 'Gold') AS gold_count,
  count(*) FILTER (WHERE medal = 'Silver') AS silver_count,
  count(*) FILTER (WHERE medal = 'Bronze') AS bronze_count
FROM athlete_entries WHERE medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY noc HAVING count(*) FILTER (WHERE medal = 'Gold') = 0
"""

NOC_BEST_SPORT_SQL = f"""
WITH c AS (
  SELECT sport, count(*) AS medal_count FROM athlete_entries
  WHERE {VALID_GAMES_SQL} AND medal IN ('Gold', 'Silver', 'Bronze') AND noc = 'IND'
    AND sport IS NOT NULL
  GROUP BY sport)
SELECT 'IND' AS noc, sport, medal_count FROM c WHERE medal_count = (SELECT max(medal_count) FROM c)
"""

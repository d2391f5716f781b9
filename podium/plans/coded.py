"""The twenty competition questions in their established ("as coded") computations.

Several of these differ from the question they are labelled with (for example
the year extremes count entry rows, not countries); the as-worded answers live
in `podium.plans.stated`. Both sets take the landed text columns as stored, so
shifted rows and case variants form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import (COLOUR_COUNT_COLUMNS, SEASON_WORDS, delete_words,
                                      is_medal, small_int)
from podium.operators.ranking import at_maximum, first_or_last, top_dense_ranks
from podium.operators.tally import medal_tally
from podium.session import ensure_checkpoint_dir


def entry_count(entries: DataFrame) -> DataFrame:
    """Question 1 as coded: the number of entry rows."""
    return entries.agg(F.count("*").alias("entry_count"))


def games_list(entries: DataFrame) -> DataFrame:
    """Question 2: the distinct edition labels as stored, false labels included."""
    return entries.select("games").distinct()


def region_count(lookup: DataFrame, label: str = "Total_No_Nations") -> DataFrame:
    """Question 3 as coded: distinct region values of the lookup, null counted as one."""
    return (lookup.select("region").distinct()
            .agg(F.lit(label).alias("label"), F.count("*").alias("region_count")))


def _year_extremes(counts: DataFrame) -> DataFrame:
    year_order = F.asc_nulls_last("year")
    highest = first_or_last(counts, [F.desc("entry_count"), year_order])
    lowest = first_or_last(counts, [F.asc("entry_count"), year_order])
    return highest.unionByName(lowest)


def year_entry_extremes(entries: DataFrame, value: str = "CAN") -> DataFrame:
    """Question 4 as coded: the years with most and fewest rows holding a code.

    Rows whose year is null or the bad value are dropped; ties go to the
    smallest year text. One group that is both extremes appears twice.
    """
    counts = (entries.where(F.col("year") != value)
              .groupBy("year").agg(F.count("noc").alias("entry_count")))
    return _year_extremes(counts)


def year_entry_extremes_scrubbed(entries: DataFrame, words=SEASON_WORDS) -> DataFrame:
    """Question 4's other coded variant: season words deleted from the year text first."""
    counts = (entries.select(delete_words("year", words).alias("year"), "noc")
              .groupBy("year").agg(F.count("noc").alias("entry_count")))
    return _year_extremes(counts)


def noc_year_counts(entries: DataFrame) -> DataFrame:
    """Question 5 as saved: distinct non-null year texts per code."""
    return entries.groupBy("noc").agg(F.count_distinct("year").alias("year_count"))


def nocs_in_all_years(entries: DataFrame) -> DataFrame:
    """Question 5 as coded: codes whose year count reaches the number of distinct years.

    The threshold counts null as a year when present, as a distinct count of
    rows does, and includes false years from shifted rows.
    """
    threshold = entries.agg(
        F.count_distinct("year") + F.max(F.when(F.col("year").isNull(), 1).otherwise(0))
    ).scalar()
    return noc_year_counts(entries).where(F.col("year_count") >= threshold)


def sport_entry_counts(entries: DataFrame) -> DataFrame:
    """Question 6 as coded: rows with a known season per sport, Winter included."""
    return entries.groupBy("sport").agg(F.count("season").alias("entry_count"))


def single_entry_sports(entries: DataFrame) -> DataFrame:
    """Question 7 as coded: sports with exactly one row that has a year."""
    return (entries.groupBy("sport").agg(F.count("year").alias("_rows"))
            .where(F.col("_rows") == 1).select("sport"))


def games_entry_counts(entries: DataFrame) -> DataFrame:
    """Question 8 as coded: rows with a known sport per edition label, largest first."""
    return (entries.groupBy("games").agg(F.count("sport").alias("entry_count"))
            .orderBy(F.desc("entry_count")))


def oldest_gold_medalists(entries: DataFrame) -> DataFrame:
    """Question 9: every gold row at the highest known age, ties and repeats kept.

    Ages are compared as numbers, so 64 beats 9; text that is not one to three
    digits is not a known age.
    """
    gold = entries.where(F.col("medal") == "Gold")
    return at_maximum(gold, small_int("age"))


def sex_entry_ratio(entries: DataFrame) -> DataFrame:
    """Question 10 as coded: `<rows div male rows> : <rows div female rows>`.

    A zero count is replaced by 1, as a lookup with default 1 does.
    """
    counts = entries.agg(
        F.count("*").alias("total"),
        F.greatest(F.count_if(F.col("sex") == "M"), F.lit(1)).alias("male"),
        F.greatest(F.count_if(F.col("sex") == "F"), F.lit(1)).alias("female"))
    return counts.select(F.concat_ws(
        " : ",
        F.expr("total div male").cast("string"),
        F.expr("total div female").cast("string")).alias("ratio"))


def _top_athletes(medal_rows: DataFrame, k: int) -> DataFrame:
    counts = medal_rows.groupBy("athlete_id", "name").agg(F.count("*").alias("medal_count"))
    return top_dense_ranks(counts, "medal_count", k).select(
        "athlete_id", "name", "medal_count", "dense_rank")


def top_gold_athletes(entries: DataFrame, k: int = 5) -> DataFrame:
    """Question 11: (athlete, name) groups in the k highest gold counts, ties kept."""
    return _top_athletes(entries.where(F.col("medal") == "Gold"), k)


def top_medal_athletes(entries: DataFrame, k: int = 5) -> DataFrame:
    """Question 12: (athlete, name) groups in the k highest medal counts, ties kept."""
    return _top_athletes(entries.where(is_medal()), k)


# Ids of this many athletes are sent to every task.
FEW_ATHLETES = 1_000_000


def top_athlete_entries(entries: DataFrame, k: int = 5) -> DataFrame:
    """All entry rows of the question 12 athletes, any name variant, medal or not.

    The athletes are found first. Unless ties make them very many, their ids go to
    every task, so that no entry rows are shuffled.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    ids = top_medal_athletes(entries, k).select("athlete_id").distinct().checkpoint()
    if ids.count() <= FEW_ATHLETES:
        ids = F.broadcast(ids)
    return entries.join(ids, "athlete_id", "left_semi")


def top_medal_nocs(entries: DataFrame, k: int = 5) -> DataFrame:
    """Question 13: codes in the k highest medal counts, ties kept."""
    counts = entries.where(is_medal()).groupBy("noc").agg(F.count("*").alias("medal_count"))
    return top_dense_ranks(counts, "medal_count", k).select("noc", "medal_count", "dense_rank")


def medal_table(entries: DataFrame) -> DataFrame:
    """Question 14: medals by colour per code; codes without medals are absent."""
    return medal_tally(entries, ["noc"])


def medal_table_by_year(entries: DataFrame) -> DataFrame:
    """Question 15 as coded: per code and year text, Summer and Winter merged."""
    return medal_tally(entries, ["noc", "year"])


def year_medal_records(entries: DataFrame) -> DataFrame:
    """Question 16 as coded: code-year rows holding an all-time colour record.

    A bag: a row holding two or three records comes back two or three times.
    One pass tests the three records and repeats each row once per record held.
    """
    table = medal_table_by_year(entries)
    best = table.agg(*[F.max(c).alias(c) for c in COLOUR_COUNT_COLUMNS])
    records = best.select(F.struct(*COLOUR_COUNT_COLUMNS)).scalar()
    held = sum((F.when(F.col(c) == records.getField(c), 1).otherwise(0)
                for c in COLOUR_COUNT_COLUMNS[1:]),
               F.when(F.col(COLOUR_COUNT_COLUMNS[0]) == records.getField(COLOUR_COUNT_COLUMNS[0]),
                      1).otherwise(0))
    return (table.withColumn("_held", held).where(F.col("_held") > 0)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_held"))))
            .select("noc", "year", *COLOUR_COUNT_COLUMNS))


def games_medal_records(entries: DataFrame) -> DataFrame:
    """Question 17 as coded: edition-code rows holding any all-time colour record, once each."""
    table = medal_tally(entries, ["games", "noc"])
    best = table.agg(*[F.max(c).alias(c) for c in COLOUR_COUNT_COLUMNS])
    records = best.select(F.struct(*COLOUR_COUNT_COLUMNS)).scalar()
    holds_any = None
    for c in COLOUR_COUNT_COLUMNS:
        test = F.col(c) == records.getField(c)
        holds_any = test if holds_any is None else holds_any | test
    return table.where(holds_any).select("games", "noc", *COLOUR_COUNT_COLUMNS)


def no_gold_silver_and_bronze(entries: DataFrame) -> DataFrame:
    """Question 18 as coded: codes with no gold but both silver and bronze."""
    return medal_table(entries).where(
        (F.col("gold_count") == 0) & (F.col("silver_count") > 0) & (F.col("bronze_count") > 0))


def noc_best_games(entries: DataFrame, noc: str = "IND") -> DataFrame:
    """Question 19 as coded: the one edition where the code won most medals.

    Ties go to the smallest edition text.
    """
    counts = (entries.where(is_medal() & (F.col("noc") == noc))
              .groupBy("games").agg(F.count("*").alias("medal_count")))
    best = first_or_last(counts, [F.desc("medal_count"), F.asc_nulls_last("games")])
    return best.select(F.lit(noc).alias("noc"), "games", "medal_count")


def noc_sport_medals(entries: DataFrame, noc: str = "IND", sport: str = "Hockey") -> DataFrame:
    """Question 20: a code's medals per edition in sports whose name contains the text.

    The match is a case-sensitive substring, so `Ice Hockey` matches `Hockey`.
    """
    return (entries.where(is_medal() & (F.col("noc") == noc) & F.col("sport").contains(sport))
            .groupBy("noc", "games", "sport").agg(F.count("*").alias("medal_count")))


# Oracle SQL over the landed tables, at the default parameters.

MEDAL_TALLY_SQL = """
count(*) FILTER (WHERE medal = 'Gold') AS gold_count,
count(*) FILTER (WHERE medal = 'Silver') AS silver_count,
count(*) FILTER (WHERE medal = 'Bronze') AS bronze_count
"""

ENTRY_COUNT_SQL = "SELECT count(*) AS entry_count FROM athlete_entries"

GAMES_LIST_SQL = "SELECT DISTINCT games FROM athlete_entries"

REGION_COUNT_SQL = """
SELECT 'Total_No_Nations' AS label, count(*) AS region_count
FROM (SELECT DISTINCT region FROM noc_lookup)
"""

YEAR_ENTRY_EXTREMES_SQL = """
WITH g AS (
  SELECT year, count(noc) AS entry_count FROM athlete_entries
  WHERE year <> 'CAN' GROUP BY year)
(SELECT * FROM g ORDER BY entry_count DESC, year ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT * FROM g ORDER BY entry_count ASC, year ASC NULLS LAST LIMIT 1)
"""

YEAR_ENTRY_EXTREMES_SCRUBBED_SQL = """
WITH g AS (
  SELECT regexp_replace(year, 'Summer|Winter|Fall|Spring', '', 'g') AS year,
         count(noc) AS entry_count
  FROM athlete_entries GROUP BY 1)
(SELECT * FROM g ORDER BY entry_count DESC, year ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT * FROM g ORDER BY entry_count ASC, year ASC NULLS LAST LIMIT 1)
"""

NOC_YEAR_COUNTS_SQL = """
SELECT noc, count(DISTINCT year) AS year_count FROM athlete_entries GROUP BY noc
"""

NOCS_IN_ALL_YEARS_SQL = """
SELECT noc, count(DISTINCT year) AS year_count FROM athlete_entries GROUP BY noc
HAVING count(DISTINCT year) >= (SELECT count(*) FROM (SELECT DISTINCT year FROM athlete_entries))
"""

SPORT_ENTRY_COUNTS_SQL = """
SELECT sport, count(season) AS entry_count FROM athlete_entries GROUP BY sport
"""

SINGLE_ENTRY_SPORTS_SQL = """
SELECT sport FROM athlete_entries GROUP BY sport HAVING count(year) = 1
"""

GAMES_ENTRY_COUNTS_SQL = """
SELECT games, count(sport) AS entry_count FROM athlete_entries GROUP BY games
ORDER BY entry_count DESC
"""

OLDEST_GOLD_MEDALISTS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN CAST(age AS INTEGER) END AS age_n
  FROM athlete_entries WHERE medal = 'Gold')
SELECT * EXCLUDE (age_n) FROM g WHERE age_n = (SELECT max(age_n) FROM g)
"""

SEX_ENTRY_RATIO_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         greatest(count(*) FILTER (WHERE sex = 'M'), 1) AS male,
         greatest(count(*) FILTER (WHERE sex = 'F'), 1) AS female
  FROM athlete_entries)
SELECT CAST(total // male AS VARCHAR) || ' : ' || CAST(total // female AS VARCHAR) AS ratio FROM c
"""

TOP_GOLD_ATHLETES_SQL = """
WITH c AS (
  SELECT athlete_id, name, count(*) AS medal_count FROM athlete_entries
  WHERE medal = 'Gold' GROUP BY athlete_id, name),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY medal_count DESC) AS INTEGER) AS dense_rank FROM c)
SELECT * FROM r WHERE dense_rank <= 5
"""

TOP_MEDAL_ATHLETES_SQL = """
WITH c AS (
  SELECT athlete_id, name, count(*) AS medal_count FROM athlete_entries
  WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY athlete_id, name),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY medal_count DESC) AS INTEGER) AS dense_rank FROM c)
SELECT * FROM r WHERE dense_rank <= 5
"""

TOP_ATHLETE_ENTRIES_SQL = """
WITH c AS (
  SELECT athlete_id, name, count(*) AS medal_count FROM athlete_entries
  WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY athlete_id, name),
r AS (SELECT *, dense_rank() OVER (ORDER BY medal_count DESC) AS dr FROM c)
SELECT * FROM athlete_entries WHERE athlete_id IN (SELECT athlete_id FROM r WHERE dr <= 5)
"""

TOP_MEDAL_NOCS_SQL = """
WITH c AS (
  SELECT noc, count(*) AS medal_count FROM athlete_entries
  WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY noc),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY medal_count DESC) AS INTEGER) AS dense_rank FROM c)
SELECT * FROM r WHERE dense_rank <= 5
"""

MEDAL_TABLE_SQL = f"""
SELECT noc, {MEDAL_TALLY_SQL} FROM athlete_entries
WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY noc
"""

MEDAL_TABLE_BY_YEAR_SQL = f"""
SELECT noc, year, {MEDAL_TALLY_SQL} FROM athlete_entries
WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY noc, year
"""

YEAR_MEDAL_RECORDS_SQL = f"""
WITH t AS ({MEDAL_TABLE_BY_YEAR_SQL})
SELECT * FROM t WHERE gold_count = (SELECT max(gold_count) FROM t)
UNION ALL SELECT * FROM t WHERE silver_count = (SELECT max(silver_count) FROM t)
UNION ALL SELECT * FROM t WHERE bronze_count = (SELECT max(bronze_count) FROM t)
"""

GAMES_MEDAL_RECORDS_SQL = f"""
WITH t AS (
  SELECT games, noc, {MEDAL_TALLY_SQL} FROM athlete_entries
  WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY games, noc)
SELECT * FROM t
WHERE gold_count = (SELECT max(gold_count) FROM t)
   OR silver_count = (SELECT max(silver_count) FROM t)
   OR bronze_count = (SELECT max(bronze_count) FROM t)
"""

NO_GOLD_SILVER_AND_BRONZE_SQL = f"""
SELECT * FROM ({MEDAL_TABLE_SQL})
WHERE gold_count = 0 AND silver_count > 0 AND bronze_count > 0
"""

NOC_BEST_GAMES_SQL = """
SELECT 'IND' AS noc, games, count(*) AS medal_count FROM athlete_entries
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND noc = 'IND'
GROUP BY games ORDER BY medal_count DESC, games ASC NULLS LAST LIMIT 1
"""

NOC_SPORT_MEDALS_SQL = """
SELECT noc, games, sport, count(*) AS medal_count FROM athlete_entries
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND noc = 'IND' AND contains(sport, 'Hockey')
GROUP BY noc, games, sport
"""

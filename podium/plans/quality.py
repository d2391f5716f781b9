"""Data-quality jobs for landed entries and the country lookup.

They report or repair what the loaders leave behind: repeated deliveries,
country codes without a lookup row, inconsistent edition labels and rule
violations. Every report is one aggregate pass; lookups are joined after the
facts are reduced to distinct codes where the question allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import (MEDAL_COLOURS, MISSING_TEXT, SMALL_COUNT_PATTERN,
                                      digest, edition_season, is_edition)
from podium.sources.tables import ENTRY_COLUMNS, ENTRY_RESULT_COLUMNS, ENTRY_TEXT_COLUMNS

# A valid country code: three upper-case ASCII letters.
NOC_PATTERN = r"^[A-Z]{3}\z"


def dedupe_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct entry (athlete_id and every result column, null equal to null).

    The kept row is the first load: earliest loaded_at, then smallest
    source_file. A row_number window with a limit of one is cut to one row
    per group in every task before the shuffle, so a row copied many times
    moves once per task.
    """
    first = Window.partitionBy(*ENTRY_RESULT_COLUMNS).orderBy("loaded_at", "source_file")
    return (entries.withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") == 1).select(*ENTRY_COLUMNS))


def enrich_region(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every entry row with region and notes of the lookup row of exactly its code.

    The lookup holds one row per code and does not grow with the facts, so the
    planner broadcasts it by its measured size; a left join keeps entries
    whose code has no row.
    """
    return entries.join(lookup.select("noc", "region", "notes"), "noc", "left").select(
        *ENTRY_COLUMNS, "region", "notes")


def check_lookup(lookup: DataFrame) -> DataFrame:
    """Every lookup row as read, with `valid`: a well-formed code that no other row repeats.

    Codes are counted per code and joined back, so no row is dropped.
    """
    counts = lookup.groupBy("noc").agg(F.count("*").alias("_rows"))
    return (lookup.join(counts, "noc", "left")
            .select("noc", "region", "notes",
                    F.coalesce(F.col("noc").rlike(NOC_PATTERN) & (F.col("_rows") == 1),
                               F.lit(False)).alias("valid")))


def unmapped_codes(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes of well-formed editions with no lookup row of exactly the same text.

    Counting per code comes first, so the anti join sees one row per code.
    """
    counts = (entries.where(is_edition() & F.col("noc").isNotNull())
              .groupBy("noc").agg(F.count("*").alias("row_count")))
    return counts.join(lookup.select("noc"), "noc", "left_anti")


def edition_label_check(entries: DataFrame) -> DataFrame:
    """Row counts per stored (games, year, season), flagging inconsistent combinations."""
    consistent = F.coalesce(
        is_edition()
        & (F.col("year") == F.substring("games", 1, 4))
        & (F.col("season") == edition_season()),
        F.lit(False))
    return (entries.groupBy("games", "year", "season").agg(F.count("*").alias("row_count"))
            .withColumn("consistent", consistent))


# The validation rules, in report order.
VALIDATION_RULES = ("bad_games", "year_mismatch", "bad_age", "bad_sex", "bad_medal",
                    "unknown_noc", "duplicate_row")


def validate_entries(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Violations of each rule over all entry rows; every rule has a row, zero included.

    Rules on single rows are conditional counts in one aggregate. Unknown codes
    and repeated rows need their own groupings: codes are counted first and
    then joined with the lookup, repeated rows counted per digest of their
    result columns. The three one-row aggregates are unpivoted and stacked,
    so the plan produces seven rows without joining them.
    """
    valid_games = F.coalesce(is_edition(), F.lit(False))
    row_rules = entries.agg(
        F.count_if(~valid_games).alias("bad_games"),
        F.count_if(valid_games & ~F.coalesce(
            (F.col("year") == F.substring("games", 1, 4))
            & (F.col("season") == edition_season()), F.lit(False))).alias("year_mismatch"),
        F.count_if(F.col("age").isNotNull() & (F.col("age") != MISSING_TEXT)
                   & ~F.col("age").rlike(SMALL_COUNT_PATTERN)).alias("bad_age"),
        F.count_if(~F.coalesce(F.col("sex").isin("M", "F"), F.lit(False))).alias("bad_sex"),
        F.count_if(~F.coalesce(F.col("medal").isin(*MEDAL_COLOURS, MISSING_TEXT),
                               F.lit(False))).alias("bad_medal"))
    known = lookup.select("noc", F.lit(True).alias("_known"))
    unknown = (entries.groupBy("noc").agg(F.count("*").alias("_rows"))
               .join(known, "noc", "left")
               .agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))),
                               F.lit(0)).alias("unknown_noc")))
    # Digests stand for the rows, so that a task holds 32 bytes of each and not its texts.
    duplicates = (entries.groupBy(digest(ENTRY_TEXT_COLUMNS)).agg(F.count("*").alias("_rows"))
                  .agg(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("duplicate_row")))
    parts = [row_rules, unknown, duplicates]
    long = [p.unpivot([], p.columns, "rule", "violations") for p in parts]
    return long[0].unionByName(long[1]).unionByName(long[2])


ENTRY_TEXT_SQL = ", ".join(ENTRY_TEXT_COLUMNS)
ENTRY_RESULT_SQL = ", ".join(ENTRY_RESULT_COLUMNS)

DEDUPE_ENTRIES_SQL = f"""
SELECT {ENTRY_RESULT_SQL}, arg_min(source_file, (loaded_at, source_file)) AS source_file,
       min(loaded_at) AS loaded_at
FROM athlete_entries GROUP BY ALL
"""

ENRICH_REGION_SQL = f"""
SELECT e.*, l.region, l.notes FROM athlete_entries e LEFT JOIN noc_lookup l ON e.noc = l.noc
"""

CHECK_LOOKUP_SQL = """
SELECT noc, region, notes,
  coalesce(regexp_full_match(noc, '[A-Z]{3}'), false)
    AND count(*) OVER (PARTITION BY noc) = 1 AS valid
FROM noc_lookup
"""

UNMAPPED_CODES_SQL = """
SELECT noc, count(*) AS row_count FROM athlete_entries
WHERE regexp_full_match(games, '[0-9]{4} (Summer|Winter)') AND noc IS NOT NULL
  AND noc NOT IN (SELECT noc FROM noc_lookup)
GROUP BY noc
"""

EDITION_LABEL_CHECK_SQL = """
SELECT games, year, season, count(*) AS row_count,
  coalesce(regexp_full_match(games, '[0-9]{4} (Summer|Winter)')
           AND year = substr(games, 1, 4) AND season = split_part(games, ' ', 2), false)
    AS consistent
FROM athlete_entries GROUP BY games, year, season
"""

VALIDATE_ENTRIES_SQL = f"""
WITH v AS (
  SELECT *, coalesce(regexp_full_match(games, '[0-9]{{4}} (Summer|Winter)'), false) AS ok
  FROM athlete_entries),
d AS (SELECT count(*) - 1 AS extra FROM athlete_entries GROUP BY {ENTRY_TEXT_SQL})
SELECT 'bad_games' AS rule, count(*) FILTER (WHERE NOT ok) AS violations FROM v
UNION ALL SELECT 'year_mismatch', count(*) FILTER (WHERE ok AND NOT coalesce(
  year = substr(games, 1, 4) AND season = split_part(games, ' ', 2), false)) FROM v
UNION ALL SELECT 'bad_age', count(*) FILTER (WHERE age IS NOT NULL AND age <> 'NA'
  AND NOT regexp_full_match(age, '[0-9]{{1,3}}')) FROM v
UNION ALL SELECT 'bad_sex', count(*) FILTER (WHERE NOT coalesce(sex IN ('M', 'F'), false)) FROM v
UNION ALL SELECT 'bad_medal', count(*) FILTER (WHERE NOT coalesce(
  medal IN ('Gold', 'Silver', 'Bronze', 'NA'), false)) FROM v
UNION ALL SELECT 'unknown_noc', count(*) FILTER (WHERE noc IS NULL
  OR noc NOT IN (SELECT noc FROM noc_lookup)) FROM v
UNION ALL SELECT 'duplicate_row', coalesce(sum(extra), 0)::BIGINT FROM d
"""

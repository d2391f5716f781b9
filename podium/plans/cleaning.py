"""Cleaning steps for landed entry rows: missing ages and damaged year text.

Shifted rows (a quoted name split at its comma) leave edition labels or country
codes in the year column. These steps drop or repair such values and find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import MISSING_TEXT, SEASON_WORDS, delete_words, is_edition
from podium.sources.tables import ENTRY_COLUMNS, ENTRY_TEXT_COLUMNS


def drop_missing(entries: DataFrame, column: str = "age",
                 sentinel: str = MISSING_TEXT) -> DataFrame:
    """Rows whose column is neither null nor exactly the sentinel; other junk stays."""
    return entries.where(F.col(column) != sentinel)


def scrub_words(entries: DataFrame, column: str = "year", words=SEASON_WORDS) -> DataFrame:
    """Every row, with each case-sensitive occurrence of the words deleted from column.

    Nothing is trimmed: `1906 Summer` becomes `1906 ` and stays apart from `1906`.
    """
    return entries.withColumn(column, delete_words(column, words))


def exclude_value(entries: DataFrame, column: str = "year", value: str = "CAN") -> DataFrame:
    """Rows whose column is present and differs from the bad value."""
    return entries.where(F.col(column) != value)


def probe_tokens(entries: DataFrame, column: str = "year",
                 tokens=("Summer", "CAN")) -> DataFrame:
    """One row per (token, distinct value containing it) with the value's row count.

    Values are counted once per distinct value before the tokens are matched,
    so the match runs on the aggregated values only.
    """
    token_array = F.array(*[F.lit(t) for t in tokens])
    suspect = None
    for t in tokens:
        test = F.col(column).contains(t)
        suspect = test if suspect is None else suspect | test
    counted = (entries.where(suspect)
               .groupBy(column).agg(F.count("*").alias("row_count")))
    return counted.select(
        F.explode(F.filter(token_array, lambda t: F.col(column).contains(t))).alias("token"),
        F.col(column), F.col("row_count"))


# How many places a split name can have moved the columns behind it.
LARGEST_SHIFT = 6


def repair_shifted(entries: DataFrame) -> DataFrame:
    """Every row, with columns back in place where a name was split at its commas, and the places moved as `shift`.

    The edition label shows how far a row moved. The parts of its name are joined
    again, the other columns move back, and the last ones become null, as their
    values are lost. A name in double quotes then loses these, and doubled quotes
    inside become single.
    """
    first = ENTRY_TEXT_COLUMNS.index("games")
    labels = ENTRY_TEXT_COLUMNS[first:first + LARGEST_SHIFT + 1]
    shift = F.coalesce(*[F.when(is_edition(c), F.lit(k)) for k, c in enumerate(labels)], F.lit(0))
    rows = entries.withColumns({"shift": shift, "_fields": F.array(*ENTRY_TEXT_COLUMNS)})
    parts = F.slice("_fields", F.lit(1), F.col("shift") + 1)
    back = {c: F.get("_fields", F.lit(i) + F.col("shift")) for i, c in enumerate(ENTRY_TEXT_COLUMNS)}
    back["name"] = F.when(F.forall(parts, lambda part: part.isNotNull()), F.array_join(parts, ","))
    rows = rows.withColumns({c: F.when(F.col("shift") == 0, F.col(c)).otherwise(value) for c, value in back.items()})
    name = F.col("name")
    quoted = name.startswith('"') & name.endswith('"') & (F.length(name) > 1)
    inner = F.replace(name.substr(F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"'))
    return rows.withColumn("name", F.when(quoted, inner).otherwise(name)).select(*ENTRY_COLUMNS, "shift")


# Oracle SQL over the landed tables, at the default parameters.

DROP_MISSING_AGE_SQL = """
SELECT * FROM athlete_entries WHERE age IS NOT NULL AND age <> 'NA'
"""

SCRUB_YEAR_WORDS_SQL = """
SELECT * REPLACE (regexp_replace(year, 'Summer|Winter|Fall|Spring', '', 'g') AS year)
FROM athlete_entries
"""

EXCLUDE_BAD_YEAR_SQL = """
SELECT * FROM athlete_entries WHERE year IS NOT NULL AND year <> 'CAN'
"""

PROBE_YEAR_TOKENS_SQL = """
SELECT t.token, e.year, count(*) AS row_count
FROM athlete_entries e
JOIN (VALUES ('Summer'), ('CAN')) AS t(token) ON contains(e.year, t.token)
GROUP BY t.token, e.year
"""

_SHIFTED_FIELD = "CASE WHEN shift = 0 THEN {c} ELSE fields[{i} + shift] END AS {c}"

REPAIR_SHIFTED_SQL = f"""
WITH listed AS (SELECT *, [{", ".join(ENTRY_TEXT_COLUMNS)}] AS fields FROM athlete_entries),
shifted AS (
    SELECT *, coalesce(list_min([k FOR k IN range(0, 7) IF regexp_full_match(fields[8 + k], '[0-9]{{4}} (Summer|Winter)')]), 0) AS shift
    FROM listed),
moved AS (
    SELECT athlete_id,
           CASE WHEN shift = 0 THEN name
                WHEN len([p FOR p IN fields[1:shift + 1] IF p IS NULL]) > 0 THEN NULL
                ELSE array_to_string(fields[1:shift + 1], ',') END AS name,
           {", ".join(_SHIFTED_FIELD.format(c=c, i=i) for i, c in enumerate(ENTRY_TEXT_COLUMNS, 1) if c != "name")},
           source_file, loaded_at, CAST(shift AS INTEGER) AS shift
    FROM shifted)
SELECT * REPLACE (CASE WHEN length(name) > 1 AND name LIKE '"%"'
                       THEN replace(substr(name, 2, length(name) - 2), '""', '"') ELSE name END AS name)
FROM moved
"""

"""Column expressions shared by the analyses.

All are Spark built-ins, so they compile into whole-stage code and predicates on
stored columns can be pushed into the scan. Patterns use `\\z` (end of input):
Java's `$` also matches before a final line break, which stored text may hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An edition label: four digits, one space, then the season.
EDITION_PATTERN = r"^[0-9]{4} (Summer|Winter)\z"

# A known age or height: one to three ASCII digits.
SMALL_COUNT_PATTERN = r"^[0-9]{1,3}\z"

# A weight: digits with an optional decimal part.
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Medal colours, best first.
MEDAL_COLOURS = ("Gold", "Silver", "Bronze")

# The colour count columns of every medal table, in colour order.
COLOUR_COUNT_COLUMNS = ("gold_count", "silver_count", "bronze_count")

# The season words the year scrub deletes.
SEASON_WORDS = ("Summer", "Winter", "Fall", "Spring")

# The sentinel text of a missing value in landed files.
MISSING_TEXT = "NA"


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def is_edition(games: str | Column = "games") -> Column:
    """True for a well-formed edition label such as `1996 Summer`."""
    return c(games).rlike(EDITION_PATTERN)


def is_medal(medal: str | Column = "medal") -> Column:
    """True when the medal text is exactly one of the three colours."""
    return c(medal).isin(*MEDAL_COLOURS)


def edition_year(games: str | Column = "games") -> Column:
    """The year of a well-formed edition label, as an integer."""
    return F.substring(c(games), 1, 4).cast("int")


def edition_season(games: str | Column = "games") -> Column:
    """The season of a well-formed edition label (its last word)."""
    return F.substring_index(c(games), " ", -1)


def small_int(text: str | Column) -> Column:
    """Text of one to three digits as an integer, otherwise null."""
    return F.when(c(text).rlike(SMALL_COUNT_PATTERN), c(text).cast("int"))


def decimal_value(text: str | Column) -> Column:
    """Decimal text as a double, otherwise null."""
    return F.when(c(text).rlike(DECIMAL_PATTERN), c(text).cast("double"))


def colour_counts(medal: str | Column = "medal") -> list[Column]:
    """One row count per medal colour: gold_count, silver_count, bronze_count."""
    return [F.count_if(c(medal) == colour).alias(name)
            for colour, name in zip(MEDAL_COLOURS, COLOUR_COUNT_COLUMNS)]


def total_medals() -> Column:
    return sum((F.col(n) for n in COLOUR_COUNT_COLUMNS[1:]), F.col(COLOUR_COUNT_COLUMNS[0]))


def digest(columns) -> Column:
    """A 256-bit digest of several columns as text: equal rows, nulls included, have equal ones.

    Each text goes in with its length before it, so that values can't run into one another.
    """
    text = lambda name: F.coalesce(F.concat(F.length(F.col(name).cast("string")), F.lit(":"), F.col(name)), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(text, columns)), 256))


def medal_strength(medal: str | Column = "medal") -> Column:
    """3 for gold, 2 for silver, 1 for bronze, null for anything else."""
    return (F.when(c(medal) == "Gold", 3).when(c(medal) == "Silver", 2)
            .when(c(medal) == "Bronze", 1))


def null_if_missing(text: str | Column) -> Column:
    """The text, or null when it is the missing-value sentinel."""
    return F.when(c(text) != MISSING_TEXT, c(text))


def delete_words(text: str | Column, words=SEASON_WORDS) -> Column:
    """Delete every case-sensitive occurrence of each word, without trimming."""
    pattern = "|".join(_quote_regex(w) for w in words)
    return F.regexp_replace(c(text), pattern, "")


def _quote_regex(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in word)

"""Readers for the landed tables, each with a declared schema.

A declared schema keeps the plan independent of file footers and makes a
missing or retyped column fail at read time instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The landed fact table: result files as text, one row per athlete entry.
ENTRY_TEXT_COLUMNS = (
    "name", "sex", "age", "height", "weight", "team", "noc", "games",
    "year", "season", "city", "sport", "event", "medal",
)

# The result columns that identify an entry row, in table order.
ENTRY_RESULT_COLUMNS = ("athlete_id",) + ENTRY_TEXT_COLUMNS

ATHLETE_ENTRIES_SCHEMA = T.StructType(
    [T.StructField("athlete_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ENTRY_TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("loaded_at", T.TimestampType())]
)

ENTRY_COLUMNS = tuple(ATHLETE_ENTRIES_SCHEMA.fieldNames())

NOC_LOOKUP_SCHEMA = T.StructType([
    T.StructField("noc", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

ENTRY_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EDITION_HOSTS_SCHEMA = T.StructType([
    T.StructField("games", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("host_noc", T.StringType()),
])

EVENT_PROGRAMME_SCHEMA = T.StructType([
    T.StructField("programme_id", T.LongType()),
    *(T.StructField(c, T.StringType()) for c in ("games", "sport", "category", "discipline", "event_name")),
])

SCHEMAS = {
    "athlete_entries": ATHLETE_ENTRIES_SCHEMA,
    "noc_lookup": NOC_LOOKUP_SCHEMA,
    "entry_lines": ENTRY_LINES_SCHEMA,
    "edition_hosts": EDITION_HOSTS_SCHEMA,
    "event_programme": EVENT_PROGRAMME_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_athlete_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "athlete_entries")


def read_noc_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "noc_lookup")


def read_entry_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_lines")


def table_files(folder: str, name: str) -> str:
    """A glob naming a table's own file or folder, for file stream sources (which need a pattern)."""
    return f"{folder.rstrip('/')}/{name}.parquet*"

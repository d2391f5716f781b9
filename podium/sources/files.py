"""Reading result files and the country lookup from CSV.

Result files double the quotes inside quoted fields. Spark's default CSV
escape is a backslash, which leaves such fields unparsed and, when the name
also holds a comma, shifts every later column; setting the escape to the
quote character parses them. A declared schema keeps the landed text shape
(the sentinel `NA` stays text, as in the landed tables), and records that do
not fit it (too few or too many fields) are kept aside in `_corrupt_record`
rather than silently padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.tables import ENTRY_RESULT_COLUMNS, NOC_LOOKUP_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"

# Result-file columns in header order, under the landed names.
ENTRY_CSV_SCHEMA = T.StructType(
    [T.StructField("athlete_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ENTRY_RESULT_COLUMNS[1:]]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def _csv_reader(spark: SparkSession, schema: T.StructType):
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN))


def read_entries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the result files at `path` (a file, folder or glob).

    Well-formed records have `_corrupt_record` null; a malformed one keeps
    its raw text there. `source_file` names the file each record came from.
    """
    return (_csv_reader(spark, ENTRY_CSV_SCHEMA).csv(path)
            .withColumn("source_file", F.input_file_name()))


def split_entries_csv(spark: SparkSession, path: str, staging: str) -> tuple[DataFrame, DataFrame]:
    """(entries, malformed) from the result files at `path`.

    Spark decides which records are malformed only when every column is
    parsed, so the full parse is written once to `staging` (a folder on
    shared storage) and both sides are read from there.
    """
    read_entries_csv(spark, path).write.mode("overwrite").parquet(staging)
    parsed = spark.read.parquet(staging)
    entries = parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    malformed = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        "source_file", F.col(CORRUPT_COLUMN).alias("record"))
    return entries, malformed


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The country lookup from CSV: code, region and notes as text.

    The region text `NA` is a value here, so no null sentinel is set; empty
    notes read as null. Lines may end in a bare carriage return.
    """
    return (spark.read.schema(NOC_LOOKUP_SCHEMA).option("header", True)
            .option("quote", '"').option("escape", '"').csv(path))

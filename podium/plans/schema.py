"""The flat result rows split into linked tables of athletes, editions, events, nations and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.columns import edition_season, edition_year
from podium.plans.cleaning import repair_shifted
from podium.plans.landing import ENTRY_KEY, keyed, typed_landed_entries

# Each table's key, and the attributes that it takes from the rows.
TABLES = {
    "athletes": (("athlete_id",), ("name", "sex", "height", "weight")),
    "editions": (("games",), ("city",)),
    "events": (("event",), ("sport",)),
    "results": (ENTRY_KEY, ("age", "team", "noc", "medal")),
}

FLAT_COLUMNS = (*ENTRY_KEY, "name", "sex", "height", "weight", "year", "season", "city", "sport", "age", "team", "noc", "region", "medal")


def result_rows(entries: DataFrame) -> DataFrame:
    """The typed rows that the tables are made of; those that a split name had shifted are repaired first."""
    columns = {c: None for key, attributes in TABLES.values() for c in (*key, *attributes)}
    return keyed(typed_landed_entries(repair_shifted(entries))).select(*columns)


def linked_tables(entries: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The tables by name, each with one row per key, from landed entries."""
    return split_rows(result_rows(entries), lookup)


def split_rows(rows: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The tables by name, each with one row per key, from `result_rows`.

    An attribute is the value on most rows of its key, ties going to the smallest;
    null if no row has any. Every table reads the rows again, so store them first.
    """
    tables = {name: rows.groupBy(*key).agg(*[F.mode(c, True).alias(c) for c in columns]) for name, (key, columns) in TABLES.items()}
    tables["editions"] = tables["editions"].select("games", edition_year().alias("year"), edition_season().alias("season"), "city")
    nations = rows.where(F.col("noc").isNotNull()).select("noc").distinct()
    tables["nations"] = nations.join(lookup.groupBy("noc").agg(F.min("region").alias("region")), "noc", "left")
    return tables


def write_linked_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table in a folder of its name, and read them back."""
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{root}/{name}") for name, table in tables.items()}


def flat_results(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per result, with the attributes that its keys lead to."""
    return (tables["results"].join(tables["athletes"], "athlete_id").join(tables["editions"], "games")
            .join(tables["events"], "event").join(tables["nations"], "noc", "left").select(*FLAT_COLUMNS))

"""What tasks hold and shuffle, by the plans of queries over whole entry rows."""

import pytest

from podium import jobs
from podium.plans import schema


def plan(answer):
    return answer._jdf.queryExecution().executedPlan().toString()


def test_entries_of_top_athletes_stay_where_they_are(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in plan(jobs.top_athlete_entries(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_rows_are_counted_without_their_texts(spark, sf001):
    dealt = [line for line in plan(jobs.validate_entries(spark, sf001)).splitlines() if "hashpartitioning" in line]
    assert dealt and not any("event#" in line for line in dealt)


def test_career_summary_copies_no_rows(spark, sf001):
    assert "Expand" not in plan(jobs.athlete_career_summary(spark, sf001))


def test_linked_tables_repair_landed_rows_once(spark, sf001, monkeypatch):
    written, write = {}, schema.write_linked_tables
    monkeypatch.setattr(schema, "write_linked_tables", lambda spark, tables, root: written.update(tables) or write(spark, tables, root))
    jobs.results_star_schema(spark, sf001)
    assert written and not any("athlete_entries" in plan(table) for table in written.values())

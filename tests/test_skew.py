"""Answers on a table where one code holds a third of all rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import athletes, coded, medals, quality, stated
from podium.sources.tables import read_athlete_entries, read_noc_lookup
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """The sf0.01 tables with the rows of the largest code copied until it holds a third of all rows.

    Copies get new athlete ids (a made-up offset), so they are new athletes of that code.
    """
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    entries = read_athlete_entries(spark, folder)
    total = entries.count()
    hot = entries.groupBy("noc").count().orderBy(F.desc("count")).first()
    # h rows of the code plus c copies of them reach a third when 2*h*c >= total - 3*h.
    h = hot["count"]
    copies = max(1, -(-(total - 3 * h) // (2 * h)))
    extra = (entries.where(F.col("noc") == hot["noc"])
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
             .withColumn("athlete_id", F.col("athlete_id") + F.col("_copy") * 10_000_000_000)
             .drop("_copy"))
    out = tmp_path_factory.mktemp("skewed")
    entries.unionByName(extra).write.parquet(str(out / "athlete_entries.parquet"))
    read_noc_lookup(spark, folder).write.parquet(str(out / "noc_lookup.parquet"))
    share = spark.read.parquet(str(out / "athlete_entries.parquet")).where(
        F.col("noc") == hot["noc"]).count() / (total + extra.count())
    assert share >= 1 / 3
    return str(out)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("athlete_entries", "noc_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [
    (jobs.medal_table, coded.MEDAL_TABLE_SQL),
    (jobs.top_medal_nocs, coded.TOP_MEDAL_NOCS_SQL),
    (jobs.nations_per_games, stated.NATIONS_PER_GAMES_SQL),
    (jobs.games_overall_leaders, stated.GAMES_OVERALL_LEADERS_SQL),
    (jobs.noc_sport_specialisation, medals.NOC_SPORT_SPECIALISATION_SQL),
    (jobs.cumulative_medals_by_noc, medals.CUMULATIVE_MEDALS_BY_NOC_SQL),
    (jobs.dedupe_entries, quality.DEDUPE_ENTRIES_SQL),
    (jobs.validate_entries, quality.VALIDATE_ENTRIES_SQL),
    (jobs.enrich_entries_region, quality.ENRICH_REGION_SQL),
    (jobs.athlete_career_summary, athletes.CAREER_SUMMARY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_skewed_answers_match_oracle(spark, skewed, job, sql):
    assert_same(job(spark, skewed), duck(skewed), sql)

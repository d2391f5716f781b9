"""Laws between answers, and plan properties that unordered comparisons cannot see."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import coded, stated
from podium.sources.tables import read_athlete_entries


def _by_noc(df):
    totals = Counter()
    for r in df.collect():
        totals[(r.noc, "g")] += r.gold_count
        totals[(r.noc, "s")] += r.silver_count
        totals[(r.noc, "b")] += r.bronze_count
    return +totals


def test_medal_tables_by_year_and_games_sum_to_the_medal_table(spark, sf001):
    entries = read_athlete_entries(spark, sf001)
    whole = _by_noc(coded.medal_table(entries))
    assert _by_noc(coded.medal_table_by_year(entries)) == whole
    valid = entries.where(F.col("games").rlike(r"^[0-9]{4} (Summer|Winter)\z"))
    assert _by_noc(stated.medal_table_by_games(entries)) == _by_noc(coded.medal_table(valid))


def test_subsets_between_coded_and_worded_answers(spark, sf001):
    narrow = {tuple(r) for r in jobs.no_gold_silver_and_bronze(spark, sf001).collect()}
    wide = {tuple(r) for r in jobs.no_gold_any_medal(spark, sf001).collect()}
    assert narrow <= wide
    colours = {tuple(r) for r in jobs.games_colour_leaders(spark, sf001).collect()}
    overall = {tuple(r) for r in jobs.games_overall_leaders(spark, sf001).collect()}
    assert colours <= overall


def test_sport_counts_sum_to_rows_with_a_season(spark, sf001):
    entries = read_athlete_entries(spark, sf001)
    total = sum(r.entry_count for r in coded.sport_entry_counts(entries).collect())
    assert total == entries.where(F.col("season").isNotNull()).count()


@pytest.mark.parametrize("plan", [coded.medal_table, coded.top_medal_athletes,
                                  stated.games_overall_leaders, coded.year_medal_records])
def test_repartitioning_changes_no_answer(spark, sf001, plan):
    entries = read_athlete_entries(spark, sf001)
    spread = entries.repartition(13, "athlete_id")
    assert Counter(map(tuple, plan(entries).collect())) == Counter(map(tuple, plan(spread).collect()))


def test_games_entry_counts_come_largest_first(spark, sf001):
    counts = [r.entry_count for r in jobs.games_entry_counts(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("job", [jobs.medal_table, jobs.top_gold_athletes, jobs.nations_per_games,
                                 jobs.ingest_entry_files, jobs.dedupe_entries,
                                 jobs.approx_age_quantiles_by_sport])
def test_plans_run_without_python_evaluation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_ranks_sort_only_the_top_values(spark, sf001):
    plan = jobs.top_medal_nocs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan

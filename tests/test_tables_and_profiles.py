"""Medal tables, athlete and profile analyses and quality reports against oracle SQL."""

import os

import pytest

from podium import jobs
from podium.plans import athletes, medals, profiles, quality
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (jobs.medal_table_rollup, medals.MEDAL_TABLE_ROLLUP_SQL),
    (jobs.noc_rank_per_games, medals.NOC_RANK_PER_GAMES_SQL),
    (jobs.cumulative_medals_by_noc, medals.CUMULATIVE_MEDALS_BY_NOC_SQL),
    (jobs.noc_medal_trend, medals.NOC_MEDAL_TREND_SQL),
    (jobs.medal_table_by_sport, medals.MEDAL_TABLE_BY_SPORT_SQL),
    (jobs.noc_sport_specialisation, medals.NOC_SPORT_SPECIALISATION_SQL),
    (jobs.event_medal_counts, medals.EVENT_MEDAL_COUNTS_SQL),
    (jobs.medal_rate_by_noc, medals.MEDAL_RATE_BY_NOC_SQL),
    (jobs.first_medal_per_noc, medals.FIRST_MEDAL_PER_NOC_SQL),
    (jobs.region_medal_table, medals.REGION_MEDAL_TABLE_SQL),
    (jobs.medal_streaks, medals.MEDAL_STREAKS_SQL),
    (jobs.medal_share_by_games, medals.MEDAL_SHARE_BY_GAMES_SQL),
    (jobs.age_at_first_medal, athletes.AGE_AT_FIRST_MEDAL_SQL),
    (jobs.athlete_career_summary, athletes.CAREER_SUMMARY_SQL),
    (jobs.multi_sport_athletes, athletes.MULTI_SPORT_ATHLETES_SQL),
    (jobs.longest_careers, athletes.LONGEST_CAREERS_SQL),
    (jobs.athlete_identity_conflicts, athletes.IDENTITY_CONFLICTS_SQL),
    (jobs.youngest_medalists, athletes.YOUNGEST_MEDALISTS_SQL),
    (jobs.age_stats_by_sport, profiles.AGE_STATS_BY_SPORT_SQL),
    (jobs.bmi_by_sport, profiles.BMI_BY_SPORT_SQL),
    (jobs.team_size_per_event, profiles.TEAM_SIZE_PER_EVENT_SQL),
    (jobs.female_share_by_games, profiles.FEMALE_SHARE_BY_GAMES_SQL),
    (jobs.host_city_per_games, profiles.HOST_CITY_PER_GAMES_SQL),
    (jobs.sport_first_last_games, profiles.SPORT_FIRST_LAST_GAMES_SQL),
    (jobs.dedupe_entries, quality.DEDUPE_ENTRIES_SQL),
    (jobs.enrich_entries_region, quality.ENRICH_REGION_SQL),
    (jobs.load_noc_lookup, quality.CHECK_LOOKUP_SQL),
    (jobs.unmapped_noc_codes, quality.UNMAPPED_CODES_SQL),
    (jobs.edition_label_check, quality.EDITION_LABEL_CHECK_SQL),
    (jobs.validate_entries, quality.VALIDATE_ENTRIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck_for(folder), sql)


def test_rollup_levels_sum(spark, sf001):
    rows = jobs.medal_table_rollup(spark, sf001).collect()
    total = [r for r in rows if r.level == "all"][0]
    seasons = [r for r in rows if r.level == "season"]
    assert sum(r.gold_count for r in seasons) == total.gold_count
    for s in seasons:
        nocs = [r for r in rows if r.level == "noc" and r.season == s.season]
        assert sum(r.bronze_count for r in nocs) == s.bronze_count


def test_validation_has_every_rule(spark, odd):
    rules = [r.rule for r in jobs.validate_entries(spark, odd).collect()]
    assert sorted(rules) == sorted(quality.VALIDATION_RULES)


def test_medal_streaks_on_built_rows(spark):
    import datetime as dt
    from podium.plans import medals as medal_plans
    from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA

    def row(noc, games, medal):
        # Invented entry rows: only code, edition and medal matter here.
        return (1, "A", "F", "20", "NA", "NA", "T", noc, games, games[:4], games[5:], "C", "S",
                "E", medal, "made-up.csv", dt.datetime(2018, 1, 1))

    rows = [row("AAA", "2000 Summer", "Gold"), row("AAA", "2004 Summer", "Bronze"),
            row("AAA", "2008 Summer", "NA"), row("AAA", "2012 Summer", "Silver"),
            row("BBB", "2008 Summer", "Gold"), row("BBB", "2002 Winter", "Gold")]
    got = {tuple(r) for r in medal_plans.medal_streaks(
        spark.createDataFrame(rows, ATHLETE_ENTRIES_SCHEMA)).collect()}
    assert got == {("AAA", "Summer", 2, "2000 Summer", "2004 Summer"),
                   ("BBB", "Summer", 1, "2008 Summer", "2008 Summer"),
                   ("BBB", "Winter", 1, "2002 Winter", "2002 Winter")}

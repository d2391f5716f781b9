"""Each analysis against its oracle SQL run by DuckDB over the same Parquet tables."""

import os

import pytest

from podium import jobs
from podium.plans import cleaning, coded, history, stated
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (jobs.drop_missing_age, cleaning.DROP_MISSING_AGE_SQL),
    (jobs.scrub_year_words, cleaning.SCRUB_YEAR_WORDS_SQL),
    (jobs.exclude_bad_year, cleaning.EXCLUDE_BAD_YEAR_SQL),
    (jobs.probe_year_tokens, cleaning.PROBE_YEAR_TOKENS_SQL),
    (jobs.entry_count, coded.ENTRY_COUNT_SQL),
    (jobs.games_list, coded.GAMES_LIST_SQL),
    (jobs.region_count, coded.REGION_COUNT_SQL),
    (jobs.year_entry_extremes, coded.YEAR_ENTRY_EXTREMES_SQL),
    (jobs.year_entry_extremes_scrubbed, coded.YEAR_ENTRY_EXTREMES_SCRUBBED_SQL),
    (jobs.noc_year_counts, coded.NOC_YEAR_COUNTS_SQL),
    (jobs.nocs_in_all_years, coded.NOCS_IN_ALL_YEARS_SQL),
    (jobs.sport_entry_counts, coded.SPORT_ENTRY_COUNTS_SQL),
    (jobs.single_entry_sports, coded.SINGLE_ENTRY_SPORTS_SQL),
    (jobs.games_entry_counts, coded.GAMES_ENTRY_COUNTS_SQL),
    (jobs.oldest_gold_medalists, coded.OLDEST_GOLD_MEDALISTS_SQL),
    (jobs.sex_entry_ratio, coded.SEX_ENTRY_RATIO_SQL),
    (jobs.top_gold_athletes, coded.TOP_GOLD_ATHLETES_SQL),
    (jobs.top_medal_athletes, coded.TOP_MEDAL_ATHLETES_SQL),
    (jobs.top_athlete_entries, coded.TOP_ATHLETE_ENTRIES_SQL),
    (jobs.top_medal_nocs, coded.TOP_MEDAL_NOCS_SQL),
    (jobs.medal_table, coded.MEDAL_TABLE_SQL),
    (jobs.medal_table_by_year, coded.MEDAL_TABLE_BY_YEAR_SQL),
    (jobs.year_medal_records, coded.YEAR_MEDAL_RECORDS_SQL),
    (jobs.games_medal_records, coded.GAMES_MEDAL_RECORDS_SQL),
    (jobs.no_gold_silver_and_bronze, coded.NO_GOLD_SILVER_AND_BRONZE_SQL),
    (jobs.noc_best_games, coded.NOC_BEST_GAMES_SQL),
    (jobs.noc_sport_medals, coded.NOC_SPORT_MEDALS_SQL),
    (jobs.games_count, stated.GAMES_COUNT_SQL),
    (jobs.nations_per_games, stated.NATIONS_PER_GAMES_SQL),
    (jobs.year_nation_extremes, stated.YEAR_NATION_EXTREMES_SQL),
    (jobs.nocs_in_all_games, stated.NOCS_IN_ALL_GAMES_SQL),
    (jobs.sports_in_all_summers, stated.SPORTS_IN_ALL_SUMMERS_SQL),
    (jobs.single_games_sports, stated.SINGLE_GAMES_SPORTS_SQL),
    (jobs.sports_per_games, stated.SPORTS_PER_GAMES_SQL),
    (jobs.sex_athlete_ratio, stated.SEX_ATHLETE_RATIO_SQL),
    (jobs.medal_table_by_games, stated.MEDAL_TABLE_BY_GAMES_SQL),
    (jobs.games_colour_leaders, stated.GAMES_COLOUR_LEADERS_SQL),
    (jobs.games_overall_leaders, stated.GAMES_OVERALL_LEADERS_SQL),
    (jobs.no_gold_any_medal, stated.NO_GOLD_ANY_MEDAL_SQL),
    (jobs.event_lineage, history.EVENT_LINEAGE_SQL),
    (jobs.programme_results_check, history.PROGRAMME_RESULTS_CHECK_SQL),
    (jobs.form_before_games, history.FORM_BEFORE_GAMES_SQL),
    (jobs.debut_cohort_return, history.DEBUT_COHORT_RETURN_SQL),
    (jobs.repair_shifted_entries, cleaning.REPAIR_SHIFTED_SQL),
    (jobs.noc_best_sport, stated.NOC_BEST_SPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck_for(folder), sql)

"""Jobs: each analysis bound to the landed tables of one folder.

A job takes a session and the folder holding `athlete_entries.parquet`,
`noc_lookup.parquet` and `entry_lines.parquet`, and returns the answer as a
lazy DataFrame (jobs that save answers or keep tables write first, then return
what they read back). Parameters keep their documented defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans import (approximate, athletes, cleaning, coded, forecast, graphs, history, landing, medals, models,
                          profiles, quality, schema, stated)
from podium.session import new_job_dir
from podium.sources import delivery
from podium.sources.tables import (ATHLETE_ENTRIES_SCHEMA, read_athlete_entries, read_entry_lines,
                                   read_noc_lookup, read_table, table_files)
from podium.streaming import streams


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_athlete_entries(spark, folder)


# Cleaning


def drop_missing_age(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing(_entries(spark, folder), "age", "NA")


def scrub_year_words(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.scrub_words(_entries(spark, folder), "year")


def exclude_bad_year(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.exclude_value(_entries(spark, folder), "year", "CAN")


def probe_year_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.probe_tokens(_entries(spark, folder), "year", ("Summer", "CAN"))


# The questions as coded


def entry_count(spark: SparkSession, folder: str) -> DataFrame:
    return coded.entry_count(_entries(spark, folder))


def games_list(spark: SparkSession, folder: str) -> DataFrame:
    return coded.games_list(_entries(spark, folder))


def region_count(spark: SparkSession, folder: str) -> DataFrame:
    return coded.region_count(read_noc_lookup(spark, folder))


def year_entry_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return coded.year_entry_extremes(_entries(spark, folder))


def year_entry_extremes_scrubbed(spark: SparkSession, folder: str) -> DataFrame:
    return coded.year_entry_extremes_scrubbed(_entries(spark, folder))


def noc_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coded.noc_year_counts(_entries(spark, folder))


def nocs_in_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return coded.nocs_in_all_years(_entries(spark, folder))


def sport_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coded.sport_entry_counts(_entries(spark, folder))


def single_entry_sports(spark: SparkSession, folder: str) -> DataFrame:
    return coded.single_entry_sports(_entries(spark, folder))


def games_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    return coded.games_entry_counts(_entries(spark, folder))


def oldest_gold_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return coded.oldest_gold_medalists(_entries(spark, folder))


def sex_entry_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return coded.sex_entry_ratio(_entries(spark, folder))


def top_gold_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return coded.top_gold_athletes(_entries(spark, folder), 5)


def top_medal_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return coded.top_medal_athletes(_entries(spark, folder), 5)


def top_athlete_entries(spark: SparkSession, folder: str) -> DataFrame:
    return coded.top_athlete_entries(_entries(spark, folder), 5)


def top_medal_nocs(spark: SparkSession, folder: str) -> DataFrame:
    return coded.top_medal_nocs(_entries(spark, folder), 5)


def medal_table(spark: SparkSession, folder: str) -> DataFrame:
    return coded.medal_table(_entries(spark, folder))


def medal_table_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return coded.medal_table_by_year(_entries(spark, folder))


def year_medal_records(spark: SparkSession, folder: str) -> DataFrame:
    return coded.year_medal_records(_entries(spark, folder))


def games_medal_records(spark: SparkSession, folder: str) -> DataFrame:
    return coded.games_medal_records(_entries(spark, folder))


def no_gold_silver_and_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return coded.no_gold_silver_and_bronze(_entries(spark, folder))


def noc_best_games(spark: SparkSession, folder: str) -> DataFrame:
    return coded.noc_best_games(_entries(spark, folder), "IND")


def noc_sport_medals(spark: SparkSession, folder: str) -> DataFrame:
    return coded.noc_sport_medals(_entries(spark, folder), "IND", "Hockey")


# The questions as worded


def games_count(spark: SparkSession, folder: str) -> DataFrame:
    return stated.games_count(_entries(spark, folder))


def nations_per_games(spark: SparkSession, folder: str) -> DataFrame:
    return stated.nations_per_games(_entries(spark, folder), read_noc_lookup(spark, folder))


def year_nation_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return stated.year_nation_extremes(_entries(spark, folder))


def nocs_in_all_games(spark: SparkSession, folder: str) -> DataFrame:
    return stated.nocs_in_all_games(_entries(spark, folder))


def sports_in_all_summers(spark: SparkSession, folder: str) -> DataFrame:
    return stated.sports_in_all_seasons(_entries(spark, folder), "Summer")


def single_games_sports(spark: SparkSession, folder: str) -> DataFrame:
    return stated.single_games_sports(_entries(spark, folder))


def sports_per_games(spark: SparkSession, folder: str) -> DataFrame:
    return stated.sports_per_games(_entries(spark, folder))


def sex_athlete_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return stated.sex_athlete_ratio(_entries(spark, folder))


def medal_table_by_games(spark: SparkSession, folder: str) -> DataFrame:
    return stated.medal_table_by_games(_entries(spark, folder))


def games_colour_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return stated.games_colour_leaders(_entries(spark, folder))


def games_overall_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return stated.games_overall_leaders(_entries(spark, folder))


def no_gold_any_medal(spark: SparkSession, folder: str) -> DataFrame:
    return stated.no_gold_any_medal(_entries(spark, folder))


def noc_best_sport(spark: SparkSession, folder: str) -> DataFrame:
    return stated.noc_best_sport(_entries(spark, folder), "IND")


# Medal tables and rankings


def medal_table_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return medals.medal_table_rollup(_entries(spark, folder))


def noc_rank_per_games(spark: SparkSession, folder: str) -> DataFrame:
    return medals.noc_rank_per_games(_entries(spark, folder))


def cumulative_medals_by_noc(spark: SparkSession, folder: str) -> DataFrame:
    return medals.cumulative_medals_by_noc(_entries(spark, folder))


def noc_medal_trend(spark: SparkSession, folder: str) -> DataFrame:
    return medals.noc_medal_trend(_entries(spark, folder))


def medal_table_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return medals.medal_table_by_sport(_entries(spark, folder))


def noc_sport_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    return medals.noc_sport_specialisation(_entries(spark, folder))


def event_medal_counts(spark: SparkSession, folder: str) -> DataFrame:
    return medals.event_medal_counts(_entries(spark, folder))


def medal_rate_by_noc(spark: SparkSession, folder: str) -> DataFrame:
    return medals.medal_rate_by_noc(_entries(spark, folder))


def host_advantage_by_noc(spark: SparkSession, folder: str) -> DataFrame:
    return medals.host_advantage_by_noc(_entries(spark, folder), read_table(spark, folder, "edition_hosts"))


def first_medal_per_noc(spark: SparkSession, folder: str) -> DataFrame:
    return medals.first_medal_per_noc(_entries(spark, folder))


def medal_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return medals.medal_streaks(_entries(spark, folder))


def medal_share_by_games(spark: SparkSession, folder: str) -> DataFrame:
    return medals.medal_share_by_games(_entries(spark, folder))


def region_medal_table(spark: SparkSession, folder: str) -> DataFrame:
    return medals.region_medal_table(_entries(spark, folder), read_noc_lookup(spark, folder))


# Athletes


def athlete_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.career_summary(_entries(spark, folder))


def multi_sport_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.multi_sport_athletes(_entries(spark, folder))


def longest_careers(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.longest_careers(_entries(spark, folder), 10)


def athlete_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.identity_conflicts(_entries(spark, folder))


def age_at_first_medal(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.age_at_first_medal(_entries(spark, folder))


def youngest_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return athletes.youngest_medalists(_entries(spark, folder))


# Profiles


def age_stats_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.age_stats_by_sport(_entries(spark, folder))


def bmi_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.bmi_by_sport(_entries(spark, folder))


def team_size_per_event(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.team_size_per_event(_entries(spark, folder))


def female_share_by_games(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.female_share_by_games(_entries(spark, folder))


def host_city_per_games(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.host_city_per_games(_entries(spark, folder))


def sport_first_last_games(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.sport_first_last_games(_entries(spark, folder))


# Data quality


def dedupe_entries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_entries(_entries(spark, folder))


def enrich_entries_region(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrich_region(_entries(spark, folder), read_noc_lookup(spark, folder))


def load_noc_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_lookup(read_noc_lookup(spark, folder))


def unmapped_noc_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_codes(_entries(spark, folder), read_noc_lookup(spark, folder))


def edition_label_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.edition_label_check(_entries(spark, folder))


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_entries(_entries(spark, folder), read_noc_lookup(spark, folder))


# Estimates and samples


def approx_distinct_athletes_per_games(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_athletes_per_games(_entries(spark, folder))


def approx_age_quantiles_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_age_quantiles_by_sport(_entries(spark, folder))


def approx_top_entry_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.top_entry_athletes(_entries(spark, folder), 100)


def sampled_entries_by_noc(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.sample_entries(_entries(spark, folder), 0.01, 42)


# Landing: deliveries, merges, partitioned tables and saved answers


def _classified(spark: SparkSession, folder: str, job: str) -> DataFrame:
    path = f"{job}/classified"
    delivery.write_classified(read_entry_lines(spark, folder), path)
    return spark.read.parquet(path)


def ingest_entry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered line once; return the typed good lines (rejects are kept beside them)."""
    return delivery.typed_entries(_classified(spark, folder, new_job_dir(spark, "ingest")))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered line once; return the quarantined lines with their reasons."""
    return delivery.rejected_lines(_classified(spark, folder, new_job_dir(spark, "quarantine")))


def upsert_entry_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest entry per key as a partitioned table, then merge the deliveries into it."""
    job = new_job_dir(spark, "upsert")
    base = (landing.latest_base_rows(landing.typed_landed_entries(_entries(spark, folder)))
            .withColumn("origin", F.lit("base")))
    landing.write_entries_table(base, f"{job}/entries")
    parsed = delivery.typed_entries(_classified(spark, folder, job))
    landing.merge_into_table(spark, f"{job}/entries", parsed, f"{job}/staging")
    return landing.read_entries_table(spark, f"{job}/entries")


def write_entries_by_games(spark: SparkSession, folder: str) -> DataFrame:
    job = new_job_dir(spark, "entries-by-games")
    return landing.write_by_games(spark, _entries(spark, folder), f"{job}/entries")


def save_answer_json(spark: SparkSession, folder: str) -> DataFrame:
    root = new_job_dir(spark, "answers")
    answer = coded.medal_table(_entries(spark, folder))
    return landing.save_json(spark, answer, landing.question_folder(root, 14))


def question_report_batch(spark: SparkSession, folder: str, questions: Iterable[int] = (17, 18, 19, 20)) -> DataFrame:
    """Answer the chosen questions and save each; by default the four that a daily run reports."""
    return landing.question_report(spark, _entries(spark, folder), read_noc_lookup(spark, folder),
                                   new_job_dir(spark, "answers"), questions)


def full_question_report(spark: SparkSession, folder: str) -> DataFrame:
    """Answer all twenty questions and save all but the first, the entry count."""
    coded.entry_count(_entries(spark, folder)).collect()
    return question_report_batch(spark, folder, landing.SAVED_QUESTIONS)


# Graphs


def co_medalist_components(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.co_medalist_components(_entries(spark, folder))


def athlete_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.athlete_identity_resolution(_entries(spark, folder))


def noc_rivalry_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.rivalry_rank(_entries(spark, folder))


# Learned answers


def athlete_body_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.athlete_body_clusters(_entries(spark, folder), 4)


def medal_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.medal_probability(_entries(spark, folder))


def body_measure_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return models.impute_body_measures(_entries(spark, folder))


# Histories and registers


def entry_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each entry, landed or delivered, with its time span."""
    job = new_job_dir(spark, "history")
    versions = history.entry_versions(_entries(spark, folder), delivery.typed_entries(_classified(spark, folder, job)))
    return history.write_entry_history(spark, versions, f"{job}/history")


def event_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return history.event_lineage(_entries(spark, folder), read_table(spark, folder, "event_programme"))


def medal_forecast_by_noc(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.medal_forecast_by_noc(_entries(spark, folder))


def official_medal_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delivered corrections, then save each edition's standings as JSON lines."""
    job = new_job_dir(spark, "standings")
    merged = landing.upsert_entries(_entries(spark, folder), delivery.typed_entries(_classified(spark, folder, job)))
    return landing.save_json(spark, medals.official_standings(merged, read_noc_lookup(spark, folder)), f"{job}/standings")


def repair_shifted_entries(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repair_shifted(_entries(spark, folder))


def person_register(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.person_register(_entries(spark, folder))


def programme_results_check(spark: SparkSession, folder: str) -> DataFrame:
    return history.programme_results_check(_entries(spark, folder), read_table(spark, folder, "event_programme"))


def form_before_games(spark: SparkSession, folder: str) -> DataFrame:
    return history.form_before_games(_entries(spark, folder))


def results_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the linked tables that reporting tools query, and return the results with all their attributes."""
    job = new_job_dir(spark, "star-schema")
    schema.result_rows(_entries(spark, folder)).write.parquet(f"{job}/rows")
    tables = schema.split_rows(spark.read.parquet(f"{job}/rows"), read_noc_lookup(spark, folder))
    return schema.flat_results(schema.write_linked_tables(spark, tables, f"{job}/tables"))


def debut_cohort_return(spark: SparkSession, folder: str) -> DataFrame:
    return history.debut_cohort_return(_entries(spark, folder))


# Streams, drained over the tables as they stand. A stream keeps its tables and its
# progress in the folder `state`; a later run with that folder takes up new files only.


def streaming_entry_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-ingest")
    lines = streams.line_stream(spark, table_files(folder, "entry_lines"))
    streams.run_until_caught_up(streams.start_entry_ingest(
        lines, f"{job}/entries", f"{job}/quarantine", f"{job}/checkpoint"))
    return streams.read_batch_table(spark, f"{job}/entries", streams.typed_entry_schema(spark))


def streaming_medal_table(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-medals")
    entries = streams.entry_stream(spark, table_files(folder, "athlete_entries"))
    streams.run_until_caught_up(streams.start_medal_table(entries, f"{job}/table",
                                                          f"{job}/checkpoint"))
    return spark.read.parquet(f"{job}/table")


def streaming_dedupe_entries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-dedupe")
    entries = streams.entry_stream(spark, table_files(folder, "athlete_entries"))
    streams.run_until_caught_up(streams.start_dedupe(entries, f"{job}/clean", f"{job}/checkpoint"))
    return streams.read_batch_table(spark, f"{job}/clean", ATHLETE_ENTRIES_SCHEMA)


def streaming_delivery_file_stats(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-file-stats")
    lines = streams.line_stream(spark, table_files(folder, "entry_lines"))
    streams.run_until_caught_up(streams.start_file_stats(lines, f"{job}/stats",
                                                         f"{job}/checkpoint"))
    return spark.read.parquet(f"{job}/stats")


def _start_from_landed(spark: SparkSession, folder: str, job: str, columns: Iterable[str], table: str) -> None:
    """Write the latest landed entry per key as the table that deliveries change, once per state folder."""
    if not landing.is_done(spark, f"{job}/started"):
        base = landing.latest_base_rows(landing.typed_landed_entries(_entries(spark, folder)))
        landing.write_entries_table(base.withColumn("origin", F.lit("base")).select(*columns), f"{job}/{table}")
        landing.set_done(spark, f"{job}/started")


def streaming_upsert_deliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-upsert")
    _start_from_landed(spark, folder, job, landing.MERGED_COLUMNS, "entries")
    lines = streams.line_stream(spark, table_files(folder, "entry_lines"))
    streams.run_until_caught_up(streams.start_upsert(
        lines, f"{job}/entries", f"{job}/quarantine", f"{job}/staging", f"{job}/checkpoint"))
    return landing.read_entries_table(spark, f"{job}/entries")


def streaming_medal_corrections(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every medal that a delivery awards, withdraws or changes for an entry already known."""
    job = state or new_job_dir(spark, "stream-medal-corrections")
    _start_from_landed(spark, folder, job, (*landing.ENTRY_KEY, "medal"), "known")
    lines = streams.line_stream(spark, table_files(folder, "entry_lines"))
    streams.run_until_caught_up(streams.start_medal_corrections(
        lines, f"{job}/known", f"{job}/corrections", f"{job}/staging", f"{job}/checkpoint"))
    return streams.read_batch_table(spark, f"{job}/corrections", streams.MEDAL_CORRECTIONS_SCHEMA)


def streaming_answer_refresh(spark: SparkSession, folder: str, state: str | None = None,
                             questions: Iterable[int] = (17, 18, 19, 20)) -> DataFrame:
    """Apply what has been delivered, save the chosen answers anew, and count how far each has changed.

    Answers are saved in `<state>/answers/<question>_question`. Changes are counted from
    the entries as they stood when the state folder was new. All questions are
    answered then, so a later run may choose others.
    """
    chosen = sorted(set(questions))
    if not chosen or not set(chosen) <= set(landing.ENTRY_QUESTIONS):
        raise ValueError(f"questions must be among {landing.ENTRY_QUESTIONS}, not {chosen}")
    job = state or new_job_dir(spark, "stream-answers")

    def answer(root: str, questions: Iterable[int]) -> None:
        entries = landing.as_landed(landing.read_entries_table(spark, f"{job}/entries"))
        landing.question_report(spark, entries, None, root, questions)

    _start_from_landed(spark, folder, job, landing.MERGED_COLUMNS, "entries")
    if not landing.is_done(spark, f"{job}/answered"):
        answer(f"{job}/first-answers", landing.ENTRY_QUESTIONS)
        landing.set_done(spark, f"{job}/answered")
    lines = streams.line_stream(spark, table_files(folder, "entry_lines"))
    streams.run_until_caught_up(streams.start_upsert(
        lines, f"{job}/entries", f"{job}/quarantine", f"{job}/staging", f"{job}/checkpoint"))
    answer(f"{job}/answers", chosen)
    return landing.answer_changes(spark, f"{job}/first-answers", f"{job}/answers", chosen)


def streaming_late_load_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    job = state or new_job_dir(spark, "stream-late-loads")
    entries = streams.entry_stream(spark, table_files(folder, "athlete_entries"))
    streams.run_until_caught_up(streams.start_late_load_counts(entries, f"{job}/counts",
                                                               f"{job}/checkpoint"))
    return spark.read.parquet(f"{job}/counts")

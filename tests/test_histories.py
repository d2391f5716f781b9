"""Corrections, histories, standings, forecasts and registers, on cases worked out by hand."""

import datetime as dt
import shutil

import pytest

from podium import jobs
from podium.plans import cleaning, graphs, history, schema
from tests.test_hand_cases import edition, entries


def day(n):
    return dt.datetime(2018, 1, n)


def delivered(spark, *changes):
    """Invented parsed deliveries: each is the same entry with the given fields changed."""
    base = dict(athlete_id=1, games="2000 Summer", event="E", name="A", sex="M", age=20, height=None, weight=None, team="T",
                noc="AAA", year=2000, season="Summer", city="C", sport="S", medal=None, loaded_at=day(9), line_id=1)
    kinds = {"athlete_id": "long", "age": "int", "height": "int", "weight": "double", "year": "int", "loaded_at": "timestamp", "line_id": "long"}
    return spark.createDataFrame([tuple({**base, **c}.values()) for c in changes], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in base))


def test_versions_of_one_entry(spark):
    landed = entries(spark, {"loaded_at": day(1)}, {"loaded_at": day(1)}, {"loaded_at": day(2)},
                     {"loaded_at": day(3), "medal": "Gold"}, {"loaded_at": day(3), "medal": "Bronze"}, {"games": "2000 Autumn"}, {"event": None})
    parsed = delivered(spark, {"loaded_at": day(3), "medal": "Silver", "line_id": 4}, {"loaded_at": day(5), "medal": "Silver", "line_id": 8},
                       {"loaded_at": day(6), "age": None, "medal": "Silver", "line_id": 9}, {"loaded_at": day(7), "line_id": 10})
    found = history.entry_versions(landed, parsed).orderBy("version").collect()
    assert [(r.version, r.age, r.medal, r.valid_from.day, r.valid_to and r.valid_to.day, r.origin) for r in found] == [
        (1, 20, None, 1, 3, "base"), (2, 20, "Bronze", 3, 3, "base"), (3, 20, "Gold", 3, 3, "base"), (4, 20, "Silver", 3, 6, "delivery"),
        (5, None, "Silver", 6, 7, "delivery"), (6, 20, None, 7, None, "delivery")]


def test_medal_corrections_follow_the_lines(spark):
    known = spark.createDataFrame([(1, "2000 Summer", "E", "Gold", None), (2, "2000 Summer", "E", None, 5), (3, "2000 Summer", "E", None, None)],
                                  "athlete_id long, games string, event string, medal string, line_id long")
    parsed = delivered(spark, {"line_id": 11, "medal": "Gold"}, {"line_id": 12}, {"line_id": 13}, {"line_id": 14, "medal": "Silver"},
                       {"athlete_id": 2, "line_id": 4, "medal": "Gold"}, {"athlete_id": 2, "line_id": 6, "medal": "Bronze", "noc": None},
                       {"athlete_id": 4, "line_id": 7, "medal": "Gold"}, {"athlete_id": 4, "line_id": 8, "medal": "Silver"})
    corrections, latest = history.medal_corrections(known, parsed)
    assert {(r.line_id, r.athlete_id, r.noc, r.old_medal, r.new_medal) for r in corrections.collect()} == {
        (12, 1, "AAA", "Gold", None), (14, 1, "AAA", None, "Silver"), (6, 2, None, None, "Bronze"), (8, 4, "AAA", "Gold", "Silver")}
    assert {(r.athlete_id, r.medal, r.line_id) for r in latest.collect()} == {
        (1, "Silver", 14), (2, "Bronze", 6), (3, None, None), (4, "Silver", 8)}


def test_split_names_are_joined_and_columns_move_back(spark):
    fields = ["M", "20", "180", "70", "T", "AAA", "2000 Summer", "2000", "Summer", "C", "S", "E", "Gold"]
    columns = ("name", "sex", "age", "height", "weight", "team", "noc", "games", "year", "season", "city", "sport", "event", "medal")
    row = lambda parts: dict(zip(columns, [*parts, *fields]))
    # Made-up names, split at their commas as a careless reader would.
    df = entries(spark, row(['"A ""B"" C', ' Jr."']), row(['"A', None, 'B"']), row(['"D ""E"" F"']), {**row(["G"]), "games": "NA"}, row(['"']))
    found = [(r.name, r.sex, r.games, r.event, r.medal, r["shift"]) for r in cleaning.repair_shifted(df).collect()]
    assert found == [('A "B" C, Jr.', "M", "2000 Summer", "E", None, 1), (None, "M", "2000 Summer", None, None, 2),
                     ('D "E" F', "M", "2000 Summer", "E", "Gold", 0), ("G", "M", "NA", "E", "Gold", 0), ('"', "M", "2000 Summer", "E", "Gold", 0)]


def test_person_record_keeps_the_most_frequent_name(spark):
    df = entries(spark, {"name": "Ann B", "medal": "Gold"}, {"name": "ann  b", "age": "old"}, {"name": "ann  b", "noc": "BBB", **edition("1996 Summer")},
                 {"athlete_id": 2, "name": "ANN B", "noc": "BBB", "age": "31", **edition("2010 Winter")}, {"athlete_id": 3, "name": "Ann B", "sex": "F", "age": None},
                 {"athlete_id": 4, "name": None})
    assert {r.person_id: tuple(r)[1:] for r in graphs.person_register(df).collect()} == {
        1: ([1, 2], "ann  b", "M", ["AAA", "BBB"], 1996, 2010, 1976, 1980, 1), 3: ([3], "Ann B", "F", ["AAA"], 2000, 2000, None, None, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_previous_edition(spark, sf001, scale):
    folder = sf001.replace("sf0.01", scale)
    table = {(r.games, r.noc): r.gold_count + r.silver_count + r.bronze_count for r in jobs.medal_table_by_games(spark, folder).collect()}
    rows = jobs.medal_forecast_by_noc(spark, folder).collect()
    for season in ("Summer", "Winter"):
        before = sorted({g for g, _ in table if g.endswith(season)})[-2]
        mine = [r for r in rows if r.season == season]
        assert all(r.last_medals == table.get((r.last_games, r.noc), 0) and r.next_medals >= 0 for r in mine)
        error = sum((r.backtest_medals - r.last_medals) ** 2 for r in mine)
        assert error <= sum((table.get((before, r.noc), 0) - r.last_medals) ** 2 for r in mine)


def test_report_answers_the_chosen_questions(spark, sf001):
    full = {r.question: r.row_count for r in jobs.full_question_report(spark, sf001).collect()}
    assert sorted(full) == list(range(2, 21))
    assert {r.question: r.row_count for r in jobs.question_report_batch(spark, sf001, [3, 14, 9]).collect()} == {q: full[q] for q in (3, 9, 14)}
    with pytest.raises(ValueError):
        jobs.question_report_batch(spark, sf001, [1, 2])

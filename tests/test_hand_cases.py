"""Hand-computed cases on small invented rows, for rules an oracle by the same hand could share."""

import datetime as dt

from podium.plans import cleaning, coded, stated
from podium.sources.tables import ATHLETE_ENTRIES_SCHEMA, ENTRY_COLUMNS, NOC_LOOKUP_SCHEMA

BASE = dict(athlete_id=1, name="A", sex="M", age="20", height="NA", weight="NA", team="T",
            noc="AAA", games="2000 Summer", year="2000", season="Summer", city="C", sport="S",
            event="E", medal="NA", source_file="made-up.csv",
            loaded_at=dt.datetime(2018, 1, 1))


def entries(spark, *overrides):
    """Invented entry rows: each is the base row with the given fields changed."""
    rows = [tuple({**BASE, **o}[c] for c in ENTRY_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, ATHLETE_ENTRIES_SCHEMA)


def edition(games):
    return dict(games=games, year=games[:4], season=games[5:])


def test_region_count_counts_null_as_a_value(spark):
    lookup = spark.createDataFrame([("X1", "A", None), ("X2", "A", None), ("X3", "B", None),
                                    ("X4", None, None)], NOC_LOOKUP_SCHEMA)
    assert coded.region_count(lookup).first().region_count == 3


def test_single_year_is_both_extremes(spark):
    df = entries(spark, {}, {"athlete_id": 2})
    assert [tuple(r) for r in coded.year_entry_extremes(df).collect()] == [("2000", 2), ("2000", 2)]


def test_year_scrub_and_exclude(spark):
    df = entries(spark, {"year": "1906"}, {"year": "1906 Summer"}, {"year": "CAN"}, {"year": None})
    scrubbed = sorted((r.year for r in cleaning.scrub_words(df, "year").collect()),
                      key=lambda v: (v is None, v))
    assert scrubbed == ["1906", "1906 ", "CAN", None]
    kept = sorted(r.year for r in cleaning.exclude_value(df, "year", "CAN").collect())
    assert kept == ["1906", "1906 Summer"]


def test_code_missing_one_winter_edition(spark):
    games = ["2000 Summer", "2002 Winter", "2004 Summer", "2004 Winter"]
    rows = [{"noc": "BBB", **edition(g)} for g in games]
    rows += [{"noc": "AAA", **edition(g)} for g in games[:3]]
    df = entries(spark, *rows)
    assert {r.noc for r in coded.nocs_in_all_years(df).collect()} == {"AAA", "BBB"}
    assert {r.noc for r in stated.nocs_in_all_games(df).collect()} == {"BBB"}


def test_sport_with_two_rows_at_one_winter_edition(spark):
    df = entries(spark, {"sport": "Luge", **edition("2002 Winter")},
                 {"sport": "Luge", "athlete_id": 2, **edition("2002 Winter")},
                 {"sport": "Rowing"}, {"sport": "Rowing", **edition("2004 Summer")})
    counts = {r.sport: r.entry_count for r in coded.sport_entry_counts(df).collect()}
    assert counts["Luge"] == 2
    assert "Luge" in {r.sport for r in stated.single_games_sports(df).collect()}
    assert "Luge" not in {r.sport for r in coded.single_entry_sports(df).collect()}


def test_oldest_gold_compares_ages_as_numbers(spark):
    df = entries(spark, {"medal": "Gold", "age": "9"}, {"medal": "Gold", "age": "64"},
                 {"medal": "Gold", "age": "64", "athlete_id": 2}, {"medal": "Gold", "age": None},
                 {"medal": "Silver", "age": "72"})
    rows = coded.oldest_gold_medalists(df).collect()
    assert sorted((r.athlete_id, r.age) for r in rows) == [(1, "64"), (2, "64")]


def test_sex_ratio_text_and_missing_women(spark):
    mixed = entries(spark, {}, {}, {}, {"sex": "F"})
    assert coded.sex_entry_ratio(mixed).first().ratio == "1 : 4"
    men = entries(spark, {}, {"athlete_id": 2}, {"athlete_id": 3})
    assert coded.sex_entry_ratio(men).first().ratio == "1 : 3"
    assert stated.sex_athlete_ratio(men).first().ratio is None


def test_top_gold_ranks_are_dense(spark):
    rows = []
    for athlete_id, golds in enumerate([6, 5, 5, 4, 3, 2, 1], start=1):
        rows += [{"athlete_id": athlete_id, "name": f"N{athlete_id}", "medal": "Gold"}] * golds
    got = sorted((r.medal_count, r.dense_rank)
                 for r in coded.top_gold_athletes(entries(spark, *rows), 5).collect())
    assert [rank for _, rank in sorted(got, reverse=True)] == [1, 2, 2, 3, 4, 5]


def test_one_code_holding_every_record(spark):
    rows = [{"medal": m, "athlete_id": i}
            for i, m in enumerate(["Gold", "Silver", "Bronze"] * 2)]
    rows += [{"noc": "BBB", "medal": "Bronze", **edition("2004 Summer")}]
    df = entries(spark, *rows)
    by_year = [tuple(r) for r in coded.year_medal_records(df).collect()]
    assert by_year == [("AAA", "2000", 2, 2, 2)] * 3
    by_games = [tuple(r) for r in coded.games_medal_records(df).collect()]
    assert by_games == [("2000 Summer", "AAA", 2, 2, 2)]

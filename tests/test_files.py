"""CSV result files and lookup: quoting, sentinels, malformed records, line ends."""

from podium.plans import coded
from podium.sources import files

HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"
TAIL = "NA,NA,Team,ABC,1996 Summer,1996,Summer,City,Sport,Sport Men's X"

# Invented result records: doubled quotes, quoted commas, sentinels and bad widths.
RECORDS = [
    f'1,"Ada ""Ace"" Vale",F,NA,{TAIL},Gold',
    f'2,"Bo ""Bix"" Rand, Jr.",M,30,{TAIL},Silver',
    f'3,"Cy Holt, II",M,9,{TAIL},Gold',
    f'4,Di,F,22,{TAIL},NA,extra',
    "6,Fo",
]


def test_entries_csv_parses_quotes_and_sets_malformed_aside(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text("\n".join([HEADER] + RECORDS) + "\n")
    entries, malformed = files.split_entries_csv(spark, str(path), str(tmp_path / "staging"))
    got = {r.athlete_id: r for r in entries.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].name == 'Ada "Ace" Vale' and got[1].age == "NA"
    assert got[2].name == 'Bo "Bix" Rand, Jr.' and got[2].sex == "M" and got[2].age == "30"
    assert got[3].name == "Cy Holt, II" and got[3].medal == "Gold"
    bad = sorted(r.record for r in malformed.collect())
    assert len(bad) == 2 and bad[0].startswith("4,Di") and bad[1] == "6,Fo"
    table = {r.noc: tuple(r)[1:] for r in coded.medal_table(entries).collect()}
    assert table == {"ABC": (2, 1, 0)}


def test_lookup_csv_with_carriage_returns_keeps_na_region(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    # Invented lookup rows, lines ended by a bare carriage return.
    path.write_bytes(b'NOC,region,notes\rAAA,Alpha,\rBBB,NA,"Note, with comma"\rCCC,Gamma,\r')
    rows = {r.noc: (r.region, r.notes) for r in files.read_lookup_csv(spark, str(path)).collect()}
    assert rows == {"AAA": ("Alpha", None), "BBB": ("NA", "Note, with comma"),
                    "CCC": ("Gamma", None)}

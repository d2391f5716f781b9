"""Home advantage on rows worked out by hand."""

from podium.plans import medals


def test_home_and_away_rates(spark):
    summer, winter = "1900 Summer", "1924 Winter"
    entries = spark.createDataFrame(
        [("AAA", summer, "Gold"), ("AAA", summer, "NA"), ("AAA", winter, "Bronze"), ("AAA", winter, None),
         ("AAA", winter, "NA"), ("AAA", winter, "NA"), ("AAA", "Summer", "Gold"), ("BBB", winter, "Silver"),
         ("CCC", summer, "Gold"), (None, summer, "Gold")], "noc string, games string, medal string")
    hosts = spark.createDataFrame([(summer, "AAA"), (summer, "AAA"), (winter, "BBB"), ("1956 Summer", None)],
                                  "games string, host_noc string")
    rows = medals.host_advantage_by_noc(entries, hosts).orderBy("noc").collect()
    assert [tuple(r) for r in rows] == [("AAA", 1, 2, 1, 0.5, 4, 1, 0.25, 0.25),
                                        ("BBB", 1, 1, 1, 1.0, 0, 0, None, None)]

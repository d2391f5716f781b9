"""How entries, events and athletes changed over time: result versions, event names, returning newcomers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.columns import edition_season, edition_year, is_edition, is_medal
from podium.plans.landing import (DEALT_KEY, ENTRY_KEY, PARTITION_COLUMNS, TYPED_COLUMNS, dealt_by_edition, keyed,
                                  latest_per_key, typed_landed_entries, with_partitions)

# What makes two versions of an entry differ, in the order that breaks ties.
RESULT_COLUMNS = ("name", "sex", "age", "height", "weight", "team", "noc", "year", "season", "city", "sport", "medal")

HISTORY_COLUMNS = (*ENTRY_KEY, "version", *RESULT_COLUMNS, "valid_from", "valid_to", "origin")


def entry_versions(entries: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every version of each entry's result, with the time span in which it was the known one.

    Versions follow one another by load time; at equal times landed rows come
    before delivered ones, and these in line order. A version that repeats the one
    before it is left out, so copies and unchanged deliveries add nothing. The last
    version of an entry has no valid_to.
    """
    base = keyed(typed_landed_entries(entries)).select(*TYPED_COLUMNS).withColumns(
        {"origin": F.lit("base"), "line_id": F.lit(None).cast("long")})
    delivered = keyed(parsed).select(*TYPED_COLUMNS, F.lit("delivery").alias("origin"), "line_id")
    rows = dealt_by_edition(base.unionByName(delivered))
    order = ["loaded_at", "origin", F.asc_nulls_first("line_id"), *map(F.asc_nulls_first, RESULT_COLUMNS)]
    window = Window.partitionBy(*DEALT_KEY).orderBy(*order)
    result = F.struct(*RESULT_COLUMNS)
    changed = (rows.withColumns({"_before": F.lag(result).over(window), "_place": F.row_number().over(window)})
               .where(~F.col("_before").eqNullSafe(result)))
    place = Window.partitionBy(*DEALT_KEY).orderBy("_place")
    return changed.withColumns({"version": F.row_number().over(place), "valid_from": F.col("loaded_at"),
                                "valid_to": F.lead("loaded_at").over(place)}).select(*HISTORY_COLUMNS, *PARTITION_COLUMNS)


def write_entry_history(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Write the history, dealt by edition as it is, as a table partitioned by edition, and read it back."""
    with_partitions(versions).write.mode("overwrite").option("compression", "zstd").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return spark.read.schema(with_partitions(versions).schema).parquet(path).select(*HISTORY_COLUMNS)


def medal_corrections(known: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Medals that a delivery awards, withdraws or changes, and the medals known after it.

    `known` has the entry key, medal and the line_id that brought it (null if
    landed). Lines count in line_id order; one older than the known version of its
    entry is passed over. An entry's first version corrects nothing.
    """
    columns = [*ENTRY_KEY, "line_id", "medal", "noc", "loaded_at", "is_known"]
    before = known.withColumns({"noc": F.lit(None).cast("string"), "loaded_at": F.lit(None).cast("timestamp"), "is_known": F.lit(True)})
    rows = dealt_by_edition(before.select(columns).unionByName(keyed(delivered).withColumn("is_known", F.lit(False)).select(columns)))
    entry = Window.partitionBy(*DEALT_KEY)
    order = entry.orderBy(F.asc_nulls_first("line_id"), F.desc("is_known"))
    newer = rows.withColumn("_known", F.max(F.when(F.col("is_known"), F.col("line_id"))).over(entry)).where(
        F.col("is_known") | F.col("_known").isNull() | (F.col("line_id") > F.col("_known")))
    steps = newer.withColumns({"_first": F.row_number().over(order) == 1, "old_medal": F.lag("medal").over(order)})
    corrections = steps.where(~F.col("_first") & ~F.col("is_known") & ~F.col("medal").eqNullSafe(F.col("old_medal"))).select(
        "line_id", *ENTRY_KEY, "noc", "old_medal", F.col("medal").alias("new_medal"), "loaded_at")
    latest = latest_per_key(newer, [F.desc_nulls_last("line_id"), F.desc("is_known")])
    return corrections, latest.select(*ENTRY_KEY, "medal", "line_id", *PARTITION_COLUMNS)


def normalised_event(text: Column) -> Column:
    """An event's name in lower case, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def event_lineage(entries: DataFrame, programme: DataFrame) -> DataFrame:
    """Events that were announced under several names, with the editions and entries of each name.

    An event is its sport, category and discipline, whatever their case and
    spacing. Programme rows without one of these, without a name or without a
    well-formed edition are left out.
    """
    parts = ["sport", "category", "discipline"]
    known = F.forall(F.array(*parts, "event_name"), lambda c: c.isNotNull())
    names = (programme.where(is_edition() & known)
             .select(normalised_event(F.concat_ws(" ", *parts)).alias("event_key"), "event_name", "games").distinct())
    renamed = names.groupBy("event_key").agg(F.count_distinct("event_name").alias("names")).where("names > 1").select("event_key")
    # Few stored spellings: normalise these, not every row.
    held = (entries.groupBy("games", "event").agg(F.count("*").alias("entries"))
            .groupBy("games", normalised_event(F.col("event")).alias("event_key")).agg(F.sum("entries").alias("entries")))
    # As text, editions order by year, then Summer before Winter.
    return (names.join(renamed, "event_key").join(held, ["games", "event_key"], "left").groupBy("event_key", "event_name")
            .agg(F.min("games").alias("first_games"), F.max("games").alias("last_games"), F.count("*").alias("games_count"),
                 F.coalesce(F.sum("entries"), F.lit(0)).alias("entries")))


def programme_results_check(entries: DataFrame, programme: DataFrame) -> DataFrame:
    """Every event of an edition that was announced or has results, with its status, entries and athletes.

    Events are matched as in `event_lineage`. Programme rows without sport, category
    or discipline can't be matched and are left out.
    """
    parts = ["sport", "category", "discipline"]
    known = F.forall(F.array(*parts), lambda c: c.isNotNull())
    announced = (programme.where(is_edition() & known)
                 .select("games", normalised_event(F.concat_ws(" ", *parts)).alias("event_key")).distinct().withColumn("announced", F.lit(True)))
    held = (entries.where(is_edition() & F.col("event").isNotNull())
            .groupBy("games", normalised_event(F.col("event")).alias("event_key"), "athlete_id").agg(F.count("*").alias("rows"))
            .groupBy("games", "event_key").agg(F.sum("rows").alias("entries"), F.count("*").alias("athletes")))
    status = (F.when(F.col("entries").isNull(), "announced_only").when(F.col("announced"), "both").otherwise("results_only"))
    return announced.join(held, ["games", "event_key"], "full").select(
        "games", "event_key", status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entries", "athletes")])


def form_before_games(entries: DataFrame) -> DataFrame:
    """What was known of each entry before its edition, beside whether it won a medal.

    Only editions of earlier years count as known. Rows are reduced to entries
    first; running sums then go over an athlete's editions and a code's years.
    """
    entry = (keyed(entries).groupBy(*ENTRY_KEY).agg(F.min("noc").alias("noc"), F.bool_or(F.coalesce(is_medal(), F.lit(False))).alias("won"))
             .withColumn("year", edition_year()))
    before = lambda key: Window.partitionBy(key).orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    athlete = before("athlete_id")
    records = (entry.groupBy("athlete_id", "games", "year").agg(F.count_if("won").alias("medals")).select(
        "athlete_id", "games", F.count("*").over(athlete).alias("earlier_games"),
        F.coalesce(F.sum("medals").over(athlete), F.lit(0)).alias("earlier_medals"),
        (F.col("year") - F.max("year").over(athlete)).alias("years_since")))
    nation = before("noc")
    rates = (entry.where(F.col("noc").isNotNull()).groupBy("noc", "year").agg(F.count("*").alias("n"), F.count_if("won").alias("medals"))
             .select("noc", "year", (F.sum("medals").over(nation) / F.sum("n").over(nation)).alias("noc_rate")))
    known = entry.join(records, ["athlete_id", "games"]).join(rates, ["noc", "year"], "left")
    fields = known.groupBy("games", "event").agg(F.count("*").alias("size"), F.sum("earlier_medals").alias("medals"))
    return known.join(fields, ["games", "event"]).select(
        *ENTRY_KEY, "noc", "earlier_games", "earlier_medals", "years_since", "noc_rate", (F.col("size") - 1).alias("field_size"),
        (F.col("medals") - F.col("earlier_medals")).alias("field_medals"), "won")


def debut_cohort_return(entries: DataFrame) -> DataFrame:
    """For each edition's newcomers, how many compete again at every later edition of its season.

    An athlete has a debut per season. Later editions at which nobody returned are
    listed with 0.
    """
    rows = entries.where(is_edition())
    # An athlete's editions are few, so they fit one row.
    seen = rows.groupBy("athlete_id", edition_season().alias("season")).agg(F.collect_set("games").alias("seen"))
    counts = (seen.select(F.array_min("seen").alias("debut_games"), F.explode("seen").alias("games"))
              .groupBy("debut_games", "games").agg(F.count("*").alias("athletes")))
    cohorts = counts.where("debut_games = games").select("debut_games", F.col("athletes").alias("newcomers"))
    editions = counts.select("games").distinct()
    later = cohorts.join(editions, (edition_season("debut_games") == edition_season("games")) & (F.col("games") > F.col("debut_games")))
    returned = F.coalesce("athletes", F.lit(0))
    return later.join(counts, ["debut_games", "games"], "left").select(
        "debut_games", "games", "newcomers", returned.alias("returned"), (returned / F.col("newcomers")).alias("return_rate"))


EVENT_LINEAGE_SQL = r"""
WITH names AS (
    SELECT DISTINCT trim(regexp_replace(lower(sport || ' ' || category || ' ' || discipline), '\s+', ' ', 'g')) AS event_key, event_name, games
    FROM event_programme
    WHERE event_name IS NOT NULL AND sport || category || discipline IS NOT NULL AND regexp_full_match(games, '[0-9]{4} (Summer|Winter)')),
held AS (
    SELECT games, trim(regexp_replace(lower(event), '\s+', ' ', 'g')) AS event_key, count(*) AS n FROM athlete_entries GROUP BY 1, 2)
SELECT event_key, event_name, min(games) AS first_games, max(games) AS last_games, count(*) AS games_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS entries
FROM names LEFT JOIN held USING (games, event_key)
WHERE event_key IN (SELECT event_key FROM names GROUP BY 1 HAVING count(DISTINCT event_name) > 1)
GROUP BY 1, 2
"""

DEBUT_COHORT_RETURN_SQL = """
WITH seen AS (
    SELECT DISTINCT athlete_id, split_part(games, ' ', 2) AS season, games
    FROM athlete_entries WHERE regexp_full_match(games, '[0-9]{4} (Summer|Winter)')),
debuts AS (SELECT athlete_id, season, min(games) AS debut_games FROM seen GROUP BY ALL),
cohorts AS (SELECT debut_games, season, count(*) AS newcomers FROM debuts GROUP BY ALL),
editions AS (SELECT DISTINCT season, games FROM seen),
back AS (SELECT debut_games, games, count(*) AS returned FROM seen JOIN debuts USING (athlete_id, season) GROUP BY ALL)
SELECT c.debut_games, e.games, newcomers, coalesce(returned, 0) AS returned, coalesce(returned, 0) / newcomers AS return_rate
FROM cohorts c JOIN editions e ON e.season = c.season AND e.games > c.debut_games
LEFT JOIN back b ON b.debut_games = c.debut_games AND b.games = e.games
"""

PROGRAMME_RESULTS_CHECK_SQL = r"""
WITH announced AS (
    SELECT DISTINCT games, trim(regexp_replace(lower(sport || ' ' || category || ' ' || discipline), '\s+', ' ', 'g')) AS event_key
    FROM event_programme
    WHERE sport || category || discipline IS NOT NULL AND regexp_full_match(games, '[0-9]{4} (Summer|Winter)')),
held AS (
    SELECT games, trim(regexp_replace(lower(event), '\s+', ' ', 'g')) AS event_key, count(*) AS n, count(DISTINCT athlete_id) AS a
    FROM athlete_entries WHERE event IS NOT NULL AND regexp_full_match(games, '[0-9]{4} (Summer|Winter)') GROUP BY 1, 2)
SELECT games, event_key,
       CASE WHEN h.n IS NULL THEN 'announced_only' WHEN p.games IS NULL THEN 'results_only' ELSE 'both' END AS status,
       coalesce(n, 0) AS entries, coalesce(a, 0) AS athletes
FROM announced p FULL JOIN held h USING (games, event_key)
"""

FORM_BEFORE_GAMES_SQL = """
WITH entry AS (
    SELECT athlete_id, games, event, min(noc) AS noc, coalesce(bool_or(medal IN ('Gold', 'Silver', 'Bronze')), false) AS won,
           CAST(substr(games, 1, 4) AS INTEGER) AS year
    FROM athlete_entries WHERE event IS NOT NULL AND regexp_full_match(games, '[0-9]{4} (Summer|Winter)') GROUP BY ALL),
known AS (
    SELECT e.athlete_id, e.games, e.event, count(DISTINCT p.games) AS earlier_games, count(*) FILTER (p.won) AS earlier_medals,
           e.year - max(p.year) AS years_since
    FROM entry e LEFT JOIN entry p ON p.athlete_id = e.athlete_id AND p.year < e.year GROUP BY e.athlete_id, e.games, e.event, e.year),
years AS (SELECT DISTINCT noc, year FROM entry),
rates AS (
    SELECT y.noc, y.year, avg(CAST(p.won AS INTEGER)) AS noc_rate
    FROM years y JOIN entry p ON p.noc = y.noc AND p.year < y.year GROUP BY ALL)
SELECT athlete_id, games, event, noc, earlier_games, earlier_medals, years_since, noc_rate,
       count(*) OVER field - 1 AS field_size, CAST(sum(earlier_medals) OVER field - earlier_medals AS BIGINT) AS field_medals, won
FROM entry JOIN known USING (athlete_id, games, event) LEFT JOIN rates USING (noc, year)
WINDOW field AS (PARTITION BY games, event)
"""

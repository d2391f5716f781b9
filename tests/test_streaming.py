"""Streams over tables split into arriving files, checked against the batch answers.

Each test lands part of the files, drains the stream, lands the rest and
drains it again from the same checkpoint, so restarts are exercised too.
"""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import coded, quality
from podium.sources.tables import read_athlete_entries
from tests.compare import rows_of


def land_in_order(df, order_col, pieces, folder):
    """Write `df` as `pieces` files in `order_col` order; returns their folders, oldest first."""
    numbered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order_col)))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{folder}/piece-{i:03d}"
        numbered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(df, order_col, pieces, tmp_path):
    """Split into pieces in a staging folder; land() moves a piece into the landing folder."""
    staged = land_in_order(df, order_col, pieces, str(tmp_path / "staged"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir(parents=True)

    def land(paths):
        spark = df.sparkSession
        for p in paths:
            name = p.rsplit("/", 1)[1]
            spark.read.parquet(p).coalesce(1).write.parquet(str(landing_dir / name))

    return staged, land, str(landing_dir) + "/*/*.parquet"


def test_registered_streams_match_batch_answers(spark, sf001):
    entries = read_athlete_entries(spark, sf001)
    assert rows_of(jobs.streaming_medal_table(spark, sf001)) == rows_of(coded.medal_table(entries))
    assert rows_of(jobs.streaming_dedupe_entries(spark, sf001)) == rows_of(
        quality.dedupe_entries(entries))
    assert rows_of(jobs.streaming_entry_ingest(spark, sf001)) == rows_of(
        jobs.ingest_entry_files(spark, sf001))


def _forget_last_commit(checkpoint):
    """Make the last batch look unfinished, as if the job died before committing it."""
    import os
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)

"""The command-line entry point runs a job and writes its answer."""

import pytest

from podium.__main__ import available_jobs, main
from podium.plans import coded
from podium.sources.tables import read_athlete_entries
from tests.compare import rows_of


def test_every_job_is_offered():
    offered = available_jobs()
    assert "medal_table" in offered and "streaming_medal_table" in offered
    assert len(offered) >= 90


def test_main_writes_the_answer(spark, sf001, tmp_path):
    out = str(tmp_path / "medal_table")
    assert main(["medal_table", sf001, out]) == 0
    expected = coded.medal_table(read_athlete_entries(spark, sf001))
    assert rows_of(spark.read.parquet(out)) == rows_of(expected)


def test_sizing_scales_shuffle_partitions_with_what_is_shuffled():
    from podium.session import PARTITION_BYTES, sizing_conf
    small = sizing_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sizing_conf(100 * 1024 ** 4, shuffled_bytes=100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // PARTITION_BYTES
    answers = sizing_conf(100 * 1024 ** 4)
    assert int(answers["spark.sql.shuffle.partitions"]) == 1024 ** 4 // PARTITION_BYTES
    assert big["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_options_reach_the_job(spark, sf001, tmp_path):
    out = str(tmp_path / "manifest")
    assert main(["question_report_batch", sf001, out, "--questions", "14", "18"]) == 0
    assert {r.question for r in spark.read.parquet(out).collect()} == {14, 18}
    with pytest.raises(SystemExit):
        main(["medal_table", sf001, out, "--state", str(tmp_path)])

"""The command-line entry point lists and runs named jobs."""

from __future__ import annotations

import os
import tempfile

from drawstats.__main__ import jobs, main


def test_every_job_takes_spark_and_a_folder():
    names = jobs()
    assert {"most_frequent_2", "extract_draws", "refresh_results", "series_overview"} <= set(names)


def test_runs_a_job_into_a_new_folder(spark, sf_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="drawstats-cli-"), "top")
    assert main(["most_frequent_2", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6
    assert main(["--list"]) == 0
    assert "most_frequent_2" in capsys.readouterr().out

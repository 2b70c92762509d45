"""The command-line runner."""

from __future__ import annotations

import os

from headway.__main__ import main
from tests.conftest import data_root


def test_runs_a_job_and_writes_its_result(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "ranking")
    assert main(["line_reliability_ranking", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "window_reliability" in capsys.readouterr().out

"""The command line lists every job and runs one over a delivery folder."""

from __future__ import annotations

import os
import tempfile

from quayside import cli
from tests.conftest import data_dir


def test_every_job_is_listed(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    names = [line.split()[0] for line in out.splitlines() if line.strip()]
    assert len(names) == len(cli.jobs()) >= 66
    assert "refresh_warehouse" in names and "stream_daily_revenue" in names


def test_run_writes_the_result(spark, scratch_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch_root), "top")
    assert cli.main(["run", "top_customers", data_dir("sf0.001"), "--out", out]) == 0
    assert 0 < spark.read.parquet(out).count() <= 10


def test_unknown_job(capsys):
    assert cli.main(["run", "no_such_job", data_dir("sf0.001")]) == 2

import os

import pytest

from profitlens.__main__ import main


def test_run_writes_result(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "value_range")
    assert main(["run", "value_range", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
    assert main(["run", "no_such_job", small_dir]) == 2


def test_list_shows_each_job_with_its_summary(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 68
    assert all(len(line.split(None, 1)) == 2 for line in lines)

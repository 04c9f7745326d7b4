import os

from rivulet.__main__ import main


def test_runs_a_job_with_a_report(spark, sf_small, scratch, capsys):
    out = os.path.join(scratch, "dedup")
    assert main(["sensors.dedup_job", sf_small, "--output", out]) == 0
    assert "removed_copies" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0

"""The command line lists reports and writes one as Parquet."""

import os

from support import sf_dir

from haveli.__main__ import main


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "bargain_limits" in names and "full_market_refresh" not in names and len(names) > 50


def test_report_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "classes")
    assert main(["report", "classify_localities", "--source", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_report(spark):
    assert main(["report", "no_such_report", "--source", sf_dir("sf0.001"), "--out", "unused"]) == 2


def test_refresh_subset_from_the_command_line(spark, scratch_dir):
    store = os.path.join(scratch_dir, "dashboard")
    assert main(["refresh", "--source", sf_dir("sf0.001"), "--store", store, "--only", "geospatial_visualization"]) == 0
    assert os.listdir(store) == ["geospatial_visualization"]

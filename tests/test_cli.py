"""The command line runs the refresh and reports."""

from __future__ import annotations

import glob

from flowmetrics.__main__ import main

import fixtures


def test_refresh_and_report(spark, scratch, capsys):
    root = fixtures.write_tables(spark, f"{scratch}/tables")
    assert main(["refresh", root, f"{scratch}/out"]) == 0
    assert glob.glob(f"{scratch}/out/squad_summary/*.csv")
    assert main(["report", "squad_summary", root]) == 0
    assert "Payments" in capsys.readouterr().out
    assert main(["report", "status_bottleneck", root, "--csv", f"{scratch}/bn"]) == 0
    assert glob.glob(f"{scratch}/bn/*.csv")


def test_refresh_exit_status_on_failed_check(spark, scratch):
    doubled = fixtures.PROJECTS + [("PPM-9", "Payments again", "PAY", "Funded", "Yes")]
    root = fixtures.write_tables(spark, f"{scratch}/tables", projects=doubled)
    assert main(["refresh", root, f"{scratch}/out"]) == 1

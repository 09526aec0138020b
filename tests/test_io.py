"""CSV extracts round-trip exactly; malformed exports fail the load; jobs replace
or remove only folders that Spark committed."""

from __future__ import annotations

import os

import pytest

from flowmetrics.sources.csv import ingest_csv_exports, read_csv, write_csv
from flowmetrics.sources.outputs import remove_own_output
from flowmetrics.sources.schemas import SCHEMAS

import fixtures


def test_roundtrip_keeps_nulls_spaces_quotes_and_doubles(spark, scratch):
    schema = "squad string, tickets bigint, avg_cycle_hours double, completed bigint, rework_pct double"
    rows = [("Ops ", 3, -0.9, 2, 33.3), (None, 1, None, 0, 0.0), ("", 2, 1e-7, 1, 100.0),
            ('Say "hi", again', 5, 21.3, 3, 20.0)]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/report"
    write_csv(df, path)
    write_csv(df, path)  # writing again replaces the extract
    assert [tuple(r) for r in read_csv(spark, path, df.schema).collect()] == rows
    with open(next(p for p in __import__("glob").glob(f"{path}/*.csv")), "rb") as f:
        head = f.read()
    assert head.startswith(b"squad,tickets,avg_cycle_hours,completed,rework_pct\r\n")


def test_empty_report_writes_header(spark, scratch):
    df = spark.createDataFrame([], "squad string, tickets bigint")
    write_csv(df, f"{scratch}/empty")
    text = open(next(p for p in __import__("glob").glob(f"{scratch}/empty/*.csv"))).read()
    assert text.strip() == "squad,tickets"


def test_ingest_counts_rows(spark, scratch):
    frames = fixtures.frames(spark)
    for name in ("issues", "changelog", "sprints", "incidents", "projects"):
        write_csv(frames[name], f"{scratch}/csv/{name}", single_file=False)
    got = {r["table"]: r["rows"] for r in ingest_csv_exports(spark, f"{scratch}/csv", f"{scratch}/typed").collect()}
    assert got == {"issues": 10, "changelog": 25, "sprints": 2, "incidents": 5, "projects": 3}
    typed = spark.read.parquet(f"{scratch}/typed/changelog.parquet")
    assert typed.where("from_status is null").count() == 1
    assert typed.where("changed_at = timestamp'2024-03-05 00:00:00'").count() == 1


def test_malformed_value_fails(spark, scratch):
    # A made-up export whose points column holds text.
    path = f"{scratch}/bad/issues"
    import os
    os.makedirs(path)
    header = ",".join(f.name for f in SCHEMAS["issues"].fields)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write(header + "\r\nA-1,Story,Done,High,lots,2024-01-01T00:00:00Z,,2024-01-02T00:00:00Z,u,S1,Ops,x\r\n")
    with pytest.raises(Exception):
        ingest_csv_exports(spark, f"{scratch}/bad", f"{scratch}/out", tables=("issues",))


def test_wrong_header_fails(spark, scratch):
    path = f"{scratch}/hdr/sprints"
    import os
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("sprint,begin,end\r\nS1,2024-01-01T00:00:00Z,2024-01-15T00:00:00Z\r\n")
    with pytest.raises(Exception):
        read_csv(spark, path, SCHEMAS["sprints"]).collect()


def test_never_replaces_a_foreign_folder(spark, scratch):
    import os

    target = f"{scratch}/notes"
    os.makedirs(target)
    with open(f"{target}/keep.txt", "w") as f:
        f.write("made up for the test")
    with pytest.raises(FileExistsError):
        write_csv(spark.createDataFrame([("a",)], "x string"), target)
    assert open(f"{target}/keep.txt").read() == "made up for the test"


def test_removal_leaves_a_folder_without_a_commit_marker(spark, scratch):
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "notes.txt"), "w") as fh:
        fh.write("kept\n")
    remove_own_output(spark, foreign)
    assert os.path.exists(os.path.join(foreign, "notes.txt"))
    ours = os.path.join(scratch, "ours")
    spark.range(3).write.parquet(ours)
    remove_own_output(spark, ours)
    assert not os.path.exists(ours)

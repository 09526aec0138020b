"""A hand-written workflow sample covering paths the landed samples rarely reach.

Hours are offsets from 2024-03-04T00:00Z. Squads are Payments (PAY), Website
(WEB) and Operations (OPS); OPS has no project. All values are made up.
"""

from __future__ import annotations

import datetime as dt

from flowmetrics.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 3, 4)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Ticket -> (sprint, points, first from-status, [(status, hour), ...])
HISTORIES = {
    "PAY-1": ("S1", 3, "To Do", [("Staging", 0), ("In Review", 4), ("Done", 24)]),
    "PAY-2": ("S1", 5, "Backlog", [("Staging", 0), ("Code Review", 2), ("Staging", 5),
                                   ("Code Review", 6), ("Accepted", 30)]),
    "PAY-3": ("S1", None, "To Do", [("Staging", 0), ("In Review", 8)]),
    "PAY-4": ("S2", 2, "To Do", [("Staging", 0), ("Dismissed", 3)]),
    "PAY-5": ("S2", 8, "To Do", [("Staging", 0), ("Done", 10), ("Staging", 12), ("Done", 20)]),
    "WEB-1": ("S1", 1, "To Do", [("Done", 5)]),
    "WEB-2": ("S1", 2, "To Do", [("Done", 1), ("Staging", 3)]),
    "WEB-3": ("S1", None, "To Do", [("Staging", 0.75), ("Done", 1)]),
    "WEB-4": ("S2", 3, "To Do", []),
    "OPS-1": ("S1", 5, "To Do", [("Staging", 0), ("Done", 6), ("Dismissed", 7)]),
}
SQUADS = {"PAY": "Payments", "WEB": "Website", "OPS": "Operations"}


def changelog_rows():
    rows, change_id = [], 1000
    for key, (_, _, first, moves) in HISTORIES.items():
        prev = first
        for status, hour in moves:
            change_id += 1
            rows.append((key, "status", prev, status, at(hour), change_id, "acct-1", at(hour)))
            prev = status
    # A non-status row whose new value is Done must be ignored.
    rows.append(("PAY-1", "assignee", None, "Done", at(1), 2000, "acct-2", at(1)))
    return rows


def issue_rows():
    rows = []
    for key, (sprint, points, _, moves) in HISTORIES.items():
        squad = SQUADS[key.split("-")[0]]
        last = moves[-1][0] if moves else "To Do"
        rows.append((key, "Story", last, "High", points, at(-1), None, at(40), f"u-{key}", sprint, squad, "made up"))
    return rows


PROJECTS = [
    ("PPM-1", "Core payments rebuild", "PAY", "Funded", "Yes"),
    ("PPM-2", "Website Refresh", "WEB", "Funded", "No"),
    ("PPM-3", "Research", "LAB", "Proposed", "No"),
]
INCIDENTS = [
    ("INC1", "PAY", "S1", "P2", at(5)),
    ("INC2", "PAY", "S1", "P3", at(6)),
    ("INC3", "WEB", "S2", "P2", at(7)),
    ("INC4", "OPS", "S1", "P4", at(8)),
    ("INC5", "PAY", "S3", "P1", at(9)),
]
SPRINTS = [
    ("S1", at(-24), at(24 * 13)),
    ("S2", at(24 * 13), at(24 * 27)),
]


def frames(spark, projects=PROJECTS):
    """The sample as DataFrames under the fixed schemas."""
    return {
        "changelog": spark.createDataFrame(changelog_rows(), SCHEMAS["changelog"]),
        "issues": spark.createDataFrame(issue_rows(), SCHEMAS["issues"]),
        "projects": spark.createDataFrame(projects, SCHEMAS["projects"]),
        "incidents": spark.createDataFrame(INCIDENTS, SCHEMAS["incidents"]),
        "sprints": spark.createDataFrame(SPRINTS, SCHEMAS["sprints"]),
        "people": spark.createDataFrame([("u-PAY-1", "Ada", True), ("u-WEB-1", None, False)], SCHEMAS["people"]),
        "squads": spark.createDataFrame([("Payments", "PAY"), ("Website", None)], SCHEMAS["squads"]),
    }


def write_tables(spark, root: str, projects=PROJECTS) -> str:
    """Land the sample as ``<root>/<table>.parquet`` and return ``root``."""
    for name, df in frames(spark, projects).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root

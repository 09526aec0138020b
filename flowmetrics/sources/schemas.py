"""Fixed schemas of the workflow tables as the tracker, incident desk and
portfolio tool export them. Timestamps are UTC instants."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS = StringType(), TimestampType()

CHANGELOG = _schema(
    ("issue_key", S),
    ("field", S),
    ("from_status", S),
    ("to_status", S),
    ("changed_at", TS),
    ("change_id", LongType()),
    ("author_id", S),
    ("ingested_at", TS),
)
ISSUES = _schema(
    ("issue_key", S),
    ("issue_type", S),
    ("current_status", S),
    ("priority", S),
    ("story_points", IntegerType()),
    ("created", TS),
    ("resolved", TS),
    ("updated", TS),
    ("assignee_id", S),
    ("sprint", S),
    ("squad", S),
    ("summary", S),
)
INCIDENTS = _schema(
    ("incident_id", S),
    ("project_key", S),
    ("sprint", S),
    ("priority", S),
    ("opened_at", TS),
)
PEOPLE = _schema(("assignee_id", S), ("display_name", S), ("active", BooleanType()))
PROJECTS = _schema(
    ("project_id", S),
    ("project_name", S),
    ("project_key", S),
    ("status", S),
    ("is_priority", S),
)
SPRINTS = _schema(("sprint", S), ("start", TS), ("end", TS))
SQUADS = _schema(("squad", S), ("home_project_key", S))

SCHEMAS: dict[str, StructType] = {
    "changelog": CHANGELOG,
    "issues": ISSUES,
    "incidents": INCIDENTS,
    "people": PEOPLE,
    "projects": PROJECTS,
    "sprints": SPRINTS,
    "squads": SQUADS,
}

# The five raw exports the delivery refresh reads.
SOURCE_TABLES = ("issues", "changelog", "sprints", "incidents", "projects")

-- Rows of the five sources by outcome, before the refresh models the accepted ones.
WITH snapshots AS (
    SELECT updated < MAX(updated) OVER (PARTITION BY issue_key) AS is_old,
           ROW_NUMBER() OVER (PARTITION BY issue_key, updated) AS copy
    FROM issues
),
outcomes AS (
    SELECT 'issues' AS "table",
           CASE WHEN is_old THEN 'outdated' WHEN copy > 1 THEN 'repeated' ELSE 'accepted' END AS outcome
    FROM snapshots
    UNION ALL
    SELECT 'changelog', CASE WHEN ROW_NUMBER() OVER (PARTITION BY change_id) > 1 THEN 'repeated' ELSE 'accepted' END
    FROM changelog
    UNION ALL
    SELECT 'incidents', CASE WHEN ROW_NUMBER() OVER (PARTITION BY incident_id) > 1 THEN 'repeated' ELSE 'accepted' END
    FROM incidents
    UNION ALL
    SELECT 'projects', CASE WHEN COUNT(*) OVER (PARTITION BY project_key) > 1 THEN 'ambiguous' ELSE 'accepted' END
    FROM projects
    UNION ALL
    SELECT 'sprints', 'accepted' FROM sprints
)
SELECT "table", outcome, COUNT(*) AS "rows"
FROM outcomes
GROUP BY "table", outcome

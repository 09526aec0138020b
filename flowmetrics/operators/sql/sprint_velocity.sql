-- Story points of completed tickets per sprint and squad.
WITH status_rows AS (
    SELECT issue_key, from_status, to_status,
           CASE WHEN from_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN from_status IN ('Done', 'Accepted') THEN 'Done' ELSE from_status END AS from_status_canon,
           CASE WHEN to_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN to_status IN ('Done', 'Accepted') THEN 'Done' ELSE to_status END AS to_status_canon,
           changed_at, change_id
    FROM changelog
    WHERE field = 'status'
),
ms AS (
    SELECT issue_key,
           MIN(CASE WHEN to_status_canon = 'Staging' THEN changed_at END) AS started_at,
           MIN(CASE WHEN to_status_canon = 'Done' THEN changed_at END) AS done_at,
           MAX(CASE WHEN from_status_canon = 'In Review' AND to_status_canon = 'Staging' THEN 1 ELSE 0 END) AS is_rework
    FROM status_rows
    GROUP BY issue_key
),
cycle AS (
    SELECT issue_key, started_at, done_at, (CASE WHEN (epoch_us(done_at) - epoch_us(started_at)) < 0 THEN -((2 * (-(epoch_us(done_at) - epoch_us(started_at))) + (360000000)) // (2 * NULLIF(360000000, 0))) ELSE (2 * (epoch_us(done_at) - epoch_us(started_at)) + (360000000)) // (2 * NULLIF(360000000, 0)) END) AS cycle_tenths
    FROM ms
    WHERE done_at IS NOT NULL
)
SELECT sprint, squad, points, pointed_tickets, CAST((CASE WHEN (10 * points) < 0 THEN -((2 * (-(10 * points)) + (pointed_tickets)) // (2 * NULLIF(pointed_tickets, 0))) ELSE (2 * (10 * points) + (pointed_tickets)) // (2 * NULLIF(pointed_tickets, 0)) END) AS DOUBLE) / CAST(10 AS DOUBLE) AS avg_points
FROM (
    SELECT sprint, squad, CAST(SUM(story_points) AS BIGINT) AS points, COUNT(story_points) AS pointed_tickets
    FROM issues
    WHERE issue_key IN (SELECT issue_key FROM cycle WHERE cycle_tenths IS NOT NULL)
    GROUP BY sprint, squad
)

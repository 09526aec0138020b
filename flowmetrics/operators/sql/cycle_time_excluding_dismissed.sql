-- Cycle time of tickets whose last status move is not Dismissed.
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
),
last_move AS (
    SELECT issue_key, to_status_canon AS last_status
    FROM status_rows
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY changed_at DESC, change_id DESC, from_status DESC, to_status DESC) = 1
)
SELECT c.issue_key, c.started_at, c.done_at, CAST(c.cycle_tenths AS DOUBLE) / CAST(10 AS DOUBLE) AS cycle_time_hours
FROM cycle c JOIN last_move l ON l.issue_key = c.issue_key
WHERE l.last_status IS DISTINCT FROM 'Dismissed'

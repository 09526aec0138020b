-- Tickets still in progress at the end of the log, with their age since first Staging.
WITH status_rows AS (
    SELECT issue_key, from_status, to_status,
           CASE WHEN from_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN from_status IN ('Done', 'Accepted') THEN 'Done' ELSE from_status END AS from_status_canon,
           CASE WHEN to_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN to_status IN ('Done', 'Accepted') THEN 'Done' ELSE to_status END AS to_status_canon,
           changed_at, change_id
    FROM changelog
    WHERE field = 'status'
),
latest AS (
    SELECT issue_key, squad FROM issues
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY updated DESC) = 1
),
last_move AS (
    SELECT issue_key, to_status_canon AS status
    FROM status_rows
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY changed_at DESC, change_id DESC, from_status DESC, to_status DESC) = 1
),
starts AS (
    SELECT issue_key, MIN(CASE WHEN to_status_canon = 'Staging' THEN changed_at END) AS started_at
    FROM status_rows GROUP BY issue_key
)
SELECT m.issue_key, l.squad, m.status, s.started_at, e.as_of,
       CAST((CASE WHEN (epoch_us(e.as_of) - epoch_us(s.started_at)) < 0 THEN -((2 * (-(epoch_us(e.as_of) - epoch_us(s.started_at))) + (360000000)) // (2 * NULLIF(360000000, 0))) ELSE (2 * (epoch_us(e.as_of) - epoch_us(s.started_at)) + (360000000)) // (2 * NULLIF(360000000, 0)) END) AS DOUBLE) / CAST(10 AS DOUBLE) AS age_hours
FROM last_move m
JOIN starts s ON s.issue_key = m.issue_key
CROSS JOIN (SELECT MAX(changed_at) AS as_of FROM status_rows) e
LEFT JOIN latest l ON l.issue_key = m.issue_key
WHERE m.status IS NULL OR m.status NOT IN ('Done', 'Dismissed')

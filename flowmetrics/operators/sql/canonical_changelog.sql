-- Status moves with board labels mapped to canonical labels.
WITH status_rows AS (
    SELECT issue_key, from_status, to_status,
           CASE WHEN from_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN from_status IN ('Done', 'Accepted') THEN 'Done' ELSE from_status END AS from_status_canon,
           CASE WHEN to_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN to_status IN ('Done', 'Accepted') THEN 'Done' ELSE to_status END AS to_status_canon,
           changed_at, change_id
    FROM changelog
    WHERE field = 'status'
)
SELECT issue_key, to_status_canon, from_status_canon, changed_at, change_id FROM status_rows

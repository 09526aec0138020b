-- Raw status labels, their canonical label and how often each is the new and the old value.
WITH status_rows AS (
    SELECT issue_key, from_status, to_status,
           CASE WHEN from_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN from_status IN ('Done', 'Accepted') THEN 'Done' ELSE from_status END AS from_status_canon,
           CASE WHEN to_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN to_status IN ('Done', 'Accepted') THEN 'Done' ELSE to_status END AS to_status_canon,
           changed_at, change_id
    FROM changelog
    WHERE field = 'status'
),
labels AS (
    SELECT to_status AS label, 1 AS t, 0 AS f FROM status_rows
    UNION ALL
    SELECT from_status AS label, 0 AS t, 1 AS f FROM status_rows
)
SELECT label, CASE WHEN label IN ('In Review', 'Code Review') THEN 'In Review' WHEN label IN ('Done', 'Accepted') THEN 'Done' ELSE label END AS canonical_label,
       CAST(SUM(t) AS BIGINT) AS to_rows, CAST(SUM(f) AS BIGINT) AS from_rows
FROM labels GROUP BY label

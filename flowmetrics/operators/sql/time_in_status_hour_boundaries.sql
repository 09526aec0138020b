-- Time in status as UTC hour boundaries crossed.
WITH status_rows AS (
    SELECT issue_key, from_status, to_status,
           CASE WHEN from_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN from_status IN ('Done', 'Accepted') THEN 'Done' ELSE from_status END AS from_status_canon,
           CASE WHEN to_status IN ('In Review', 'Code Review') THEN 'In Review' WHEN to_status IN ('Done', 'Accepted') THEN 'Done' ELSE to_status END AS to_status_canon,
           changed_at, change_id
    FROM changelog
    WHERE field = 'status'
),
seq AS (
    SELECT *,
           lead(changed_at) OVER (PARTITION BY issue_key ORDER BY changed_at, change_id, from_status, to_status) AS next_ts,
           row_number() OVER (PARTITION BY issue_key ORDER BY changed_at, change_id, from_status, to_status) AS step
    FROM status_rows
)
SELECT issue_key, to_status_canon AS status,
       CAST(epoch_us(date_trunc('hour', next_ts AT TIME ZONE 'UTC')) // 3600000000
            - epoch_us(date_trunc('hour', changed_at AT TIME ZONE 'UTC')) // 3600000000 AS BIGINT) AS hours_in_status
FROM seq

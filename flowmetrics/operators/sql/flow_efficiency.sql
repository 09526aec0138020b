-- Per squad: closed hours worked against closed hours waiting.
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
),
visits AS (
    SELECT issue_key, to_status_canon AS status, (CASE WHEN (epoch_us(next_ts) - epoch_us(changed_at)) < 0 THEN -((2 * (-(epoch_us(next_ts) - epoch_us(changed_at))) + (360000000)) // (2 * NULLIF(360000000, 0))) ELSE (2 * (epoch_us(next_ts) - epoch_us(changed_at)) + (360000000)) // (2 * NULLIF(360000000, 0)) END) AS tenths
    FROM seq
),
closed AS (
    SELECT * FROM visits WHERE tenths IS NOT NULL
),
latest AS (
    SELECT issue_key, squad FROM issues
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY updated DESC) = 1
)
SELECT squad, CAST(a AS DOUBLE) / CAST(10 AS DOUBLE) AS active_hours, CAST(w AS DOUBLE) / CAST(10 AS DOUBLE) AS waiting_hours,
       CAST((CASE WHEN (1000 * a) < 0 THEN -((2 * (-(1000 * a)) + (a + w)) // (2 * NULLIF(a + w, 0))) ELSE (2 * (1000 * a) + (a + w)) // (2 * NULLIF(a + w, 0)) END) AS DOUBLE) / CAST(10 AS DOUBLE) AS flow_efficiency_pct
FROM (
    SELECT l.squad,
           CAST(SUM(CASE WHEN c.status = 'Staging' THEN c.tenths ELSE 0 END) AS BIGINT) AS a,
           CAST(SUM(CASE WHEN c.status IN ('In Review', 'Blocked') THEN c.tenths ELSE 0 END) AS BIGINT) AS w
    FROM closed c LEFT JOIN latest l ON l.issue_key = c.issue_key
    GROUP BY l.squad
)

-- Tickets per squad and canonical status at the end of every UTC day.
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
latest AS (
    SELECT issue_key, squad FROM issues
    QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY updated DESC) = 1
),
deltas AS (
    SELECT l.squad, s.status, s.d, SUM(s.delta) AS delta
    FROM (
        SELECT issue_key, to_status_canon AS status, epoch_us(changed_at) // 86400000000 AS d, 1 AS delta FROM seq
        UNION ALL
        SELECT issue_key, to_status_canon, epoch_us(next_ts) // 86400000000, -1 FROM seq WHERE next_ts IS NOT NULL
    ) s
    LEFT JOIN latest l ON l.issue_key = s.issue_key
    GROUP BY l.squad, s.status, s.d
),
bounds AS (
    SELECT MIN(epoch_us(changed_at)) // 86400000000 AS lo, MAX(epoch_us(changed_at)) // 86400000000 AS hi
    FROM status_rows
),
calendar AS (
    SELECT p.squad, p.status, g.d
    FROM (SELECT DISTINCT squad, status FROM deltas) p, bounds b, generate_series(b.lo, b.hi) AS g(d)
)
SELECT DATE '1970-01-01' + CAST(c.d AS INTEGER) AS day, c.squad, c.status,
       CAST(SUM(COALESCE(x.delta, 0)) OVER (PARTITION BY c.squad, c.status ORDER BY c.d) AS BIGINT) AS tickets
FROM calendar c
LEFT JOIN deltas x ON x.squad IS NOT DISTINCT FROM c.squad AND x.status IS NOT DISTINCT FROM c.status AND x.d = c.d

-- Each status's share of delay by mean visit length and by total hours.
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
stats AS (
    SELECT status, n, s, (CASE WHEN (s) < 0 THEN -((2 * (-(s)) + (n)) // (2 * NULLIF(n, 0))) ELSE (2 * (s) + (n)) // (2 * NULLIF(n, 0)) END) AS a
    FROM (SELECT status, COUNT(*) AS n, CAST(SUM(tenths) AS BIGINT) AS s FROM closed GROUP BY status)
)
SELECT status, CAST(a AS DOUBLE) / CAST(10 AS DOUBLE) AS avg_hours_in_status, n,
       CAST((CASE WHEN (1000 * a) < 0 THEN -((2 * (-(1000 * a)) + ((SELECT CAST(SUM(a) AS BIGINT) FROM stats))) // (2 * NULLIF((SELECT CAST(SUM(a) AS BIGINT) FROM stats), 0))) ELSE (2 * (1000 * a) + ((SELECT CAST(SUM(a) AS BIGINT) FROM stats))) // (2 * NULLIF((SELECT CAST(SUM(a) AS BIGINT) FROM stats), 0)) END) AS DOUBLE) / CAST(10 AS DOUBLE) AS share_of_mean_pct,
       CAST((CASE WHEN (1000 * s) < 0 THEN -((2 * (-(1000 * s)) + ((SELECT CAST(SUM(s) AS BIGINT) FROM stats))) // (2 * NULLIF((SELECT CAST(SUM(s) AS BIGINT) FROM stats), 0))) ELSE (2 * (1000 * s) + ((SELECT CAST(SUM(s) AS BIGINT) FROM stats))) // (2 * NULLIF((SELECT CAST(SUM(s) AS BIGINT) FROM stats), 0)) END) AS DOUBLE) / CAST(10 AS DOUBLE) AS share_of_total_pct
FROM stats

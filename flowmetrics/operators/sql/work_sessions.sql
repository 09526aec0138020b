WITH changes AS (
    SELECT DISTINCT issue_key, change_id, changed_at, field, author_id FROM changelog
), marked AS (
    SELECT *, coalesce(changed_at - lag(changed_at) OVER w >= INTERVAL 8 HOUR, true)::INT AS begins
    FROM changes
    WINDOW w AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY issue_key ORDER BY changed_at, change_id) AS session
    FROM marked
)
SELECT issue_key, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
       count(*) FILTER (field = 'status') AS status_moves, count(DISTINCT author_id) AS people
FROM numbered
GROUP BY issue_key, session

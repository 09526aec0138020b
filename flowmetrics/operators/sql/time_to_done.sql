WITH moves AS (
    SELECT *, CASE WHEN to_status = 'Accepted' THEN 'Done' WHEN to_status = 'Code Review' THEN 'In Review'
              ELSE to_status END AS status
    FROM changelog
    WHERE field = 'status'
), spans AS (
    SELECT issue_key, min(changed_at) FILTER (status = 'Staging') AS started_at,
           min(changed_at) FILTER (status = 'Done') AS done_at,
           max_by(struct_pack(status := status, at := changed_at), (changed_at, change_id)) AS last
    FROM moves
    GROUP BY issue_key
), runs AS (
    SELECT issue_key, done_at IS NOT NULL AS done,
           round(epoch_us(coalesce(done_at, CASE WHEN last.status = 'Dismissed' THEN last.at END,
                                   (SELECT max(changed_at) FROM moves)) - started_at) / 360000000::DOUBLE)::BIGINT AS tenths
    FROM spans
    WHERE started_at IS NOT NULL AND (done_at IS NULL OR done_at >= started_at)
), latest AS (
    SELECT issue_key, arg_max_null(squad, updated) AS squad FROM issues GROUP BY issue_key
), counts AS (
    SELECT squad, tenths, count(*) AS n, count(*) FILTER (done) AS finished
    FROM runs LEFT JOIN latest USING (issue_key)
    GROUP BY squad, tenths
), falls AS (
    SELECT *, 1 - finished / sum(n) OVER (PARTITION BY squad ORDER BY tenths DESC) AS kept
    FROM counts
), shares AS (
    SELECT *, product(kept) OVER (PARTITION BY squad ORDER BY tenths) AS share
    FROM falls
)
SELECT squad, sum(n)::BIGINT AS started, sum(finished)::BIGINT AS finished,
       min(tenths) FILTER (share <= 0.50 + 1e-9) / 10::DOUBLE AS p50_hours,
       min(tenths) FILTER (share <= 0.15 + 1e-9) / 10::DOUBLE AS p85_hours
FROM shares
GROUP BY squad

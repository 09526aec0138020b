WITH moves AS (
    SELECT DISTINCT issue_key, changed_at, change_id, author_id,
           CASE WHEN to_status = 'Code Review' THEN 'In Review' ELSE to_status END AS status
    FROM changelog
    WHERE field = 'status'
), reviews AS (
    SELECT status, changed_at, lead(changed_at) OVER w AS left_at, lead(author_id) OVER w AS author_id,
           lead(status) OVER w AS next_status
    FROM moves
    WINDOW w AS (PARTITION BY issue_key ORDER BY changed_at, change_id)
), load AS (
    SELECT author_id, count(*) AS reviews, count(*) FILTER (next_status = 'Staging') AS sent_back,
           sum(round(epoch_us(left_at - changed_at) / 360000000::DOUBLE))::BIGINT AS tenths
    FROM reviews
    WHERE status = 'In Review' AND left_at IS NOT NULL
    GROUP BY author_id
)
SELECT l.author_id, p.display_name, reviews, sent_back,
       (2 * tenths + reviews) // (2 * reviews) / 10::DOUBLE AS avg_wait_hours,
       ((2000 * reviews + sum(reviews) OVER ()) // (2 * sum(reviews) OVER ()))::BIGINT / 10::DOUBLE AS share_pct
FROM load l LEFT JOIN people p ON p.assignee_id = l.author_id

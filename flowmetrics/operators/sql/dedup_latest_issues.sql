-- The latest snapshot of every ticket.
SELECT issue_key, issue_type, current_status, priority, story_points, created, resolved, updated,
       assignee_id, sprint, squad, summary
FROM issues
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY updated DESC) = 1

-- Project key from the ticket key prefix and the matching projects' flag.
SELECT i.issue_key, split_part(i.issue_key, '-', 1) AS project_key, p.is_priority
FROM issues i LEFT JOIN projects p ON p.project_key = split_part(i.issue_key, '-', 1)

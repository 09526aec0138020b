-- Ticket key prefixes that match no project, with their row counts.
SELECT split_part(issue_key, '-', 1) AS project_key, COUNT(*) AS tickets
FROM issues
WHERE split_part(issue_key, '-', 1) NOT IN (SELECT project_key FROM projects)
GROUP BY 1

WITH tickets AS (
    SELECT issue_key, arg_max_null(squad, updated) AS squad, arg_max_null(created, updated) AS created,
           arg_max_null(sprint, updated) AS sprint
    FROM issues
    GROUP BY issue_key
), changes AS (
    SELECT DISTINCT issue_key, changed_at, change_id, from_status, to_status FROM changelog WHERE field = 'Sprint'
), instants AS (
    SELECT sprint, "start" AS at, true AS is_start FROM sprints
    UNION ALL
    SELECT sprint, "end", false FROM sprints
), planned AS (
    SELECT t.issue_key, t.squad, i.sprint, i.is_start,
           CASE WHEN t.created > i.at THEN NULL
                WHEN count(c.issue_key) = 0 THEN any_value(t.sprint)
                WHEN count(*) FILTER (c.changed_at <= i.at) = 0
                THEN arg_min_null(c.from_status, (c.changed_at, c.change_id))
                ELSE arg_max_null(c.to_status, (c.changed_at, c.change_id)) FILTER (c.changed_at <= i.at) END AS planned_in
    FROM tickets t CROSS JOIN instants i LEFT JOIN changes c ON c.issue_key = t.issue_key
    GROUP BY t.issue_key, t.squad, t.created, i.sprint, i.at, i.is_start
), both_ends AS (
    SELECT issue_key, squad, sprint, bool_or(is_start) AS first, bool_or(NOT is_start) AS last
    FROM planned
    WHERE planned_in = sprint
    GROUP BY issue_key, squad, sprint
)
SELECT sprint, squad, count(*) FILTER (first) AS at_start, count(*) FILTER (NOT first) AS added,
       count(*) FILTER (NOT last) AS removed, count(*) FILTER (last) AS at_end
FROM both_ends
GROUP BY sprint, squad

-- Squads linked to projects whose name contains the squad's first four characters.
WITH squad_match AS (
    SELECT s.squad, p.project_key
    FROM (SELECT DISTINCT squad FROM issues WHERE squad IS NOT NULL) s
    LEFT JOIN projects p ON contains(lower(p.project_name), lower(substring(s.squad, 1, 4)))
)
SELECT squad, project_key FROM squad_match

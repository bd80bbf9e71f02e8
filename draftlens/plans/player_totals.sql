-- Season totals by position, by team name and by both; null keys dropped per grouping.
WITH players AS (
    SELECT el.*, t.short_name AS team_short_name, t.name AS team_name, et.singular_name_short AS position
    FROM elements el
    LEFT JOIN teams t ON t.id = el.team
    LEFT JOIN element_types et ON et.id = el.element_type
),
g AS (
    SELECT 'position' AS grouping, position, NULL::VARCHAR AS team_name, * EXCLUDE (position, team_name) FROM players WHERE position IS NOT NULL
    UNION ALL
    SELECT 'team_name', NULL, team_name, * EXCLUDE (position, team_name) FROM players WHERE team_name IS NOT NULL
    UNION ALL
    SELECT 'position_team_name', position, team_name, * EXCLUDE (position, team_name) FROM players WHERE position IS NOT NULL AND team_name IS NOT NULL
)
SELECT grouping, position, team_name, count(*)::BIGINT AS players,
       coalesce(sum(total_points), 0)::BIGINT AS total_points,
       coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(assists), 0)::BIGINT AS assists
FROM g GROUP BY grouping, position, team_name

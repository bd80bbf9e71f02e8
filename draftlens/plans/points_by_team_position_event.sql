-- Match points over the seven non-empty subsets of team, position and gameweek.
WITH players AS (
    SELECT el.*, t.short_name AS team_short_name, t.name AS team_name, et.singular_name_short AS position
    FROM elements el
    LEFT JOIN teams t ON t.id = el.team
    LEFT JOIN element_types et ON et.id = el.element_type
),
m AS (SELECT h.*, p.team_name, p.position FROM player_history h JOIN players p ON p.id = h.element),
g AS (
    SELECT CASE WHEN GROUPING(team_name) = 0 AND GROUPING(position) = 1 AND GROUPING(event) = 1 THEN 'team_name'
                WHEN GROUPING(team_name) = 1 AND GROUPING(position) = 0 AND GROUPING(event) = 1 THEN 'position'
                WHEN GROUPING(team_name) = 1 AND GROUPING(position) = 1 AND GROUPING(event) = 0 THEN 'event'
                WHEN GROUPING(team_name) = 0 AND GROUPING(position) = 0 AND GROUPING(event) = 1 THEN 'team_name_position'
                WHEN GROUPING(team_name) = 0 AND GROUPING(position) = 1 AND GROUPING(event) = 0 THEN 'team_name_event'
                WHEN GROUPING(team_name) = 1 AND GROUPING(position) = 0 AND GROUPING(event) = 0 THEN 'position_event'
                ELSE 'team_name_position_event' END AS grouping,
           team_name, position, event,
           GROUPING(team_name) AS gt, GROUPING(position) AS gp, GROUPING(event) AS ge,
           count(*)::BIGINT AS matches, sum(total_points)::BIGINT AS total_points, sum(minutes)::BIGINT AS minutes,
           sum(goals_scored)::BIGINT AS goals_scored, sum(assists)::BIGINT AS assists,
           coalesce(sum(bonus), 0)::BIGINT AS bonus
    FROM m
    GROUP BY GROUPING SETS ((team_name), (position), (event), (team_name, position), (team_name, event), (position, event), (team_name, position, event))
)
SELECT grouping, team_name, position, event, matches, total_points, minutes, goals_scored, assists, bonus
FROM g
WHERE (gt = 1 OR team_name IS NOT NULL) AND (gp = 1 OR position IS NOT NULL) AND (ge = 1 OR event IS NOT NULL)

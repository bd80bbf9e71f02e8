-- Statistics of every column of the player table by position, by team and by both.
WITH texts AS (
    SELECT p.singular_name_short AS "by position", t.name AS "by team", COLUMNS(e.*)::VARCHAR
    FROM elements e LEFT JOIN element_types p ON p.id = e.element_type LEFT JOIN teams t ON t.id = e.team
), cells AS (
    SELECT "by position" AS position, "by team" AS team_name, column_name, nullif(value, '') AS value
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ("by position", "by team"))))
), kinds AS (
    SELECT column_name, coalesce(bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')), false) AS numeric
    FROM cells GROUP BY column_name
), typed AS (
    SELECT c.*, numeric, CASE WHEN numeric THEN value::DOUBLE END AS number FROM cells c JOIN kinds USING (column_name)
), counted AS (
    SELECT position, team_name, column_name, numeric, GROUPING(position, team_name) AS unused,
        count(value) AS count, CASE WHEN numeric THEN count(DISTINCT number) ELSE count(DISTINCT value) END AS nunique,
        CASE WHEN numeric THEN coalesce(sum(number), 0) END AS sum, max(number) AS max, min(number) AS min,
        avg(number) AS mean, median(number) AS median, stddev_samp(number) AS std, list(number) AS numbers
    FROM typed
    GROUP BY GROUPING SETS ((position, column_name, numeric), (team_name, column_name, numeric), (position, team_name, column_name, numeric))
)
SELECT CASE unused WHEN 1 THEN 'position' WHEN 2 THEN 'team_name' ELSE 'position_team_name' END AS "grouping",
    position, team_name, column_name, count, nunique, sum, max, min, mean, median,
    (SELECT v FROM (SELECT unnest(numbers) AS v) WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS mode, std
FROM counted
WHERE (unused = 2 OR position IS NOT NULL) AND (unused = 1 OR team_name IS NOT NULL)

-- Entry-by-gameweek matrices of four summary measures, one row per entry and measure.
WITH ms AS (
WITH mh AS (
    SELECT * FROM manager_history
    QUALIFY row_number() OVER (PARTITION BY entry, event ORDER BY points) = 1
),
ent AS (SELECT entry_id, league_id, short_name FROM league_entries),
tx AS (
    SELECT t.* FROM (SELECT * FROM transactions
                     QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN ent ON ent.entry_id = t.entry
),
counts AS (
    SELECT entry, event, count(result) AS attempted, count(*) FILTER (WHERE result = 'a') AS successful
    FROM tx GROUP BY ALL
),
latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
picks AS (
    SELECT manager AS entry, event, p.element AS element, p.position AS position
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest)
),
bench AS (
    SELECT p.entry, p.event, sum(h.total_points) AS points_on_bench
    FROM picks p JOIN player_history h ON h.element = p.element AND h.event = p.event
    WHERE p.position > 11 AND p.entry IN (SELECT entry_id FROM ent)
    GROUP BY ALL
),
base AS (
    SELECT e.league_id, m.entry, m.event, e.short_name AS manager,
           m.points::BIGINT AS gw_points,
           m.total_points::BIGINT AS total_points,
           b.points_on_bench::BIGINT AS points_on_bench,
           (b.points_on_bench + m.points)::BIGINT AS points_inc_bench,
           CASE WHEN m.points = 0 THEN NULL ELSE b.points_on_bench::DOUBLE / m.points END
               AS bench_points_div_total_points,
           nullif(c.attempted, 0)::BIGINT AS attempted_transfers,
           nullif(c.successful, 0)::BIGINT AS successful_transfers
    FROM mh m
    JOIN ent e ON e.entry_id = m.entry
    LEFT JOIN counts c ON c.entry = m.entry AND c.event = m.event
    LEFT JOIN bench b ON b.entry = m.entry AND b.event = m.event
)
SELECT league_id, entry, event, manager,
  coalesce(gw_points, 0) AS gw_points,
  coalesce(trunc(CASE WHEN gw_points IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY gw_points DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, gw_points) - 1) / 2.0 END), 0)::INTEGER AS gw_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(gw_points, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(gw_points, 0)) - 1) / 2.0)::INTEGER AS gw_points_rank,
  coalesce(total_points, 0) AS total_points,
  coalesce(CASE WHEN total_points IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY total_points DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, total_points) - 1) / 2.0 END, 0)::DOUBLE AS total_points_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(total_points, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(total_points, 0)) - 1) / 2.0)::INTEGER AS total_points_rank,
  coalesce(points_on_bench, 0) AS points_on_bench,
  coalesce(CASE WHEN points_on_bench IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY points_on_bench DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, points_on_bench) - 1) / 2.0 END, 0)::DOUBLE AS points_on_bench_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(points_on_bench, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(points_on_bench, 0)) - 1) / 2.0)::INTEGER AS points_on_bench_rank,
  coalesce(points_inc_bench, 0) AS points_inc_bench,
  coalesce(CASE WHEN points_inc_bench IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY points_inc_bench DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, points_inc_bench) - 1) / 2.0 END, 0)::DOUBLE AS points_inc_bench_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(points_inc_bench, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(points_inc_bench, 0)) - 1) / 2.0)::INTEGER AS points_inc_bench_rank,
  coalesce(bench_points_div_total_points, 0)::DOUBLE AS bench_points_div_total_points,
  coalesce(CASE WHEN bench_points_div_total_points IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY bench_points_div_total_points DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, bench_points_div_total_points) - 1) / 2.0 END, 0)::DOUBLE AS bench_points_div_total_points_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(bench_points_div_total_points, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(bench_points_div_total_points, 0)) - 1) / 2.0)::INTEGER AS bench_points_div_total_points_rank,
  coalesce(attempted_transfers, 0) AS attempted_transfers,
  coalesce(CASE WHEN attempted_transfers IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY attempted_transfers DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, attempted_transfers) - 1) / 2.0 END, 0)::DOUBLE AS attempted_transfers_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(attempted_transfers, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(attempted_transfers, 0)) - 1) / 2.0)::INTEGER AS attempted_transfers_rank,
  coalesce(successful_transfers, 0) AS successful_transfers,
  coalesce(CASE WHEN successful_transfers IS NOT NULL THEN rank() OVER (PARTITION BY league_id, event ORDER BY successful_transfers DESC NULLS LAST) + (count(*) OVER (PARTITION BY league_id, event, successful_transfers) - 1) / 2.0 END, 0)::DOUBLE AS successful_transfers_rank_by_gw,
  trunc(rank() OVER (PARTITION BY league_id ORDER BY coalesce(successful_transfers, 0) DESC) + (count(*) OVER (PARTITION BY league_id, coalesce(successful_transfers, 0)) - 1) / 2.0)::INTEGER AS successful_transfers_rank
FROM base
),
long AS (
    SELECT league_id, entry, manager, event, 'gw_points' AS measure, gw_points::DOUBLE AS value FROM ms
    UNION ALL SELECT league_id, entry, manager, event, 'points_on_bench', points_on_bench FROM ms
    UNION ALL SELECT league_id, entry, manager, event, 'attempted_transfers', attempted_transfers FROM ms
    UNION ALL SELECT league_id, entry, manager, event, 'successful_transfers', successful_transfers FROM ms
)
SELECT league_id, entry, manager, measure, max(value) FILTER (WHERE event = 1)::BIGINT AS gw_1, max(value) FILTER (WHERE event = 2)::BIGINT AS gw_2, max(value) FILTER (WHERE event = 3)::BIGINT AS gw_3, max(value) FILTER (WHERE event = 4)::BIGINT AS gw_4, max(value) FILTER (WHERE event = 5)::BIGINT AS gw_5, max(value) FILTER (WHERE event = 6)::BIGINT AS gw_6, max(value) FILTER (WHERE event = 7)::BIGINT AS gw_7, max(value) FILTER (WHERE event = 8)::BIGINT AS gw_8, max(value) FILTER (WHERE event = 9)::BIGINT AS gw_9, max(value) FILTER (WHERE event = 10)::BIGINT AS gw_10, max(value) FILTER (WHERE event = 11)::BIGINT AS gw_11, max(value) FILTER (WHERE event = 12)::BIGINT AS gw_12, max(value) FILTER (WHERE event = 13)::BIGINT AS gw_13, max(value) FILTER (WHERE event = 14)::BIGINT AS gw_14, max(value) FILTER (WHERE event = 15)::BIGINT AS gw_15, max(value) FILTER (WHERE event = 16)::BIGINT AS gw_16, max(value) FILTER (WHERE event = 17)::BIGINT AS gw_17, max(value) FILTER (WHERE event = 18)::BIGINT AS gw_18, max(value) FILTER (WHERE event = 19)::BIGINT AS gw_19, max(value) FILTER (WHERE event = 20)::BIGINT AS gw_20, max(value) FILTER (WHERE event = 21)::BIGINT AS gw_21, max(value) FILTER (WHERE event = 22)::BIGINT AS gw_22, max(value) FILTER (WHERE event = 23)::BIGINT AS gw_23, max(value) FILTER (WHERE event = 24)::BIGINT AS gw_24, max(value) FILTER (WHERE event = 25)::BIGINT AS gw_25, max(value) FILTER (WHERE event = 26)::BIGINT AS gw_26, max(value) FILTER (WHERE event = 27)::BIGINT AS gw_27, max(value) FILTER (WHERE event = 28)::BIGINT AS gw_28, max(value) FILTER (WHERE event = 29)::BIGINT AS gw_29, max(value) FILTER (WHERE event = 30)::BIGINT AS gw_30, max(value) FILTER (WHERE event = 31)::BIGINT AS gw_31, max(value) FILTER (WHERE event = 32)::BIGINT AS gw_32, max(value) FILTER (WHERE event = 33)::BIGINT AS gw_33, max(value) FILTER (WHERE event = 34)::BIGINT AS gw_34, max(value) FILTER (WHERE event = 35)::BIGINT AS gw_35, max(value) FILTER (WHERE event = 36)::BIGINT AS gw_36, max(value) FILTER (WHERE event = 37)::BIGINT AS gw_37, max(value) FILTER (WHERE event = 38)::BIGINT AS gw_38
FROM long GROUP BY league_id, entry, manager, measure

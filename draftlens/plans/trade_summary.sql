-- Trades per league entry from the latest fetch of each trade: offered, received, accepted, players swapped.
WITH p AS (
    SELECT * FROM raw_payloads
    WHERE endpoint = 'draft/league/trades'
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
      AND list_contains(json_keys(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{}' END), 'trades')
),
t AS (
    SELECT league_id, fetched_at, unnest(from_json(json_extract(body, '$.trades'),
        '[{"id":"BIGINT","offered_entry":"BIGINT","received_entry":"BIGINT","state":"VARCHAR","tradeitems":[{"element_in":"BIGINT","element_out":"BIGINT"}]}]')) AS tr
    FROM p
),
latest AS (
    SELECT league_id, tr.id AS id, tr.offered_entry AS offered_entry, tr.received_entry AS received_entry,
           tr.state AS state, coalesce(len(tr.tradeitems), 0) AS players
    FROM t QUALIFY row_number() OVER (PARTITION BY league_id, tr.id ORDER BY fetched_at DESC) = 1
),
sides AS (
    SELECT league_id, offered_entry AS entry, true AS offered, state, players FROM latest
    UNION ALL SELECT league_id, received_entry, false, state, players FROM latest
),
agg AS (
    SELECT league_id, entry,
           count(*) FILTER (WHERE offered) AS offered, count(*) FILTER (WHERE NOT offered) AS received,
           count(*) FILTER (WHERE offered AND state = 'a') AS offered_accepted,
           count(*) FILTER (WHERE NOT offered AND state = 'a') AS received_accepted,
           coalesce(sum(players) FILTER (WHERE state = 'a'), 0) AS players_swapped
    FROM sides WHERE entry IS NOT NULL GROUP BY ALL
)
SELECT a.league_id, a.entry, e.short_name AS manager, a.offered::BIGINT AS offered, a.received::BIGINT AS received,
       a.offered_accepted::BIGINT AS offered_accepted, a.received_accepted::BIGINT AS received_accepted,
       a.players_swapped::BIGINT AS players_swapped
FROM agg a LEFT JOIN league_entries e ON e.entry_id = a.entry

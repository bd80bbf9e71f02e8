-- One row per traded player pair of every accepted trades payload.
WITH p AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object,
           CASE endpoint WHEN 'league/element-status' THEN 'element_status' WHEN 'draft/league/trades' THEN 'trades'
                WHEN 'pl/event-status' THEN 'status' WHEN 'game' THEN 'current_event'
                WHEN 'bootstrap-static' THEN 'elements' WHEN 'event/live' THEN 'elements'
                WHEN 'element-summary' THEN 'fixtures' WHEN 'entry/history' THEN 'history' END AS required
    FROM raw_payloads
),
q AS (
    SELECT *, coalesce(is_object AND list_contains(CASE WHEN is_object THEN json_keys(body) END, required), false) AS accepted
    FROM p
),
t AS (
    SELECT league_id, unnest(from_json(json_extract(body, '$.trades'),
        '[{"id":"BIGINT","offered_entry":"BIGINT","received_entry":"BIGINT","state":"VARCHAR","offer_time":"VARCHAR","response_time":"VARCHAR","tradeitems":[{"element_in":"BIGINT","element_out":"BIGINT"}]}]')) AS tr
    FROM q WHERE accepted AND endpoint = 'draft/league/trades'
),
i AS (SELECT league_id, tr, unnest(tr.tradeitems) AS it FROM t)
SELECT league_id, tr.id AS trade_id, tr.offered_entry AS offered_entry, tr.received_entry AS received_entry,
       tr.state AS state, tr.offer_time AS offer_time, tr.response_time AS response_time,
       it.element_in AS element_in, it.element_out AS element_out
FROM i

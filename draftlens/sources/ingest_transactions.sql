-- Transactions once per id, with the request time parsed as a UTC instant.
SELECT id, entry, event, element_in, element_out, kind, result, added,
       strptime(added, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMP AS added_at
FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1

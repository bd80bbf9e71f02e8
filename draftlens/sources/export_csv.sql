-- League entries exactly as stored.
SELECT * FROM league_entries

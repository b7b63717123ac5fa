-- uses: valid_events
SELECT window_start, window_end, wiki, count(*) AS edit_count
FROM (SELECT DISTINCT window_start, window_end, wiki, event_ts, title, "user", event_type FROM valid_events)
GROUP BY ALL

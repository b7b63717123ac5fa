-- uses: valid_events
SELECT window_start, window_end, wiki, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count
FROM valid_events
WHERE window_end <= (SELECT max(event_ts) FROM valid_events) - INTERVAL 10 MINUTE
GROUP BY ALL

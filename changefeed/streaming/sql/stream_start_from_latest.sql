-- uses: valid_events
SELECT window_start, window_end, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count
FROM valid_events
WHERE logged_at::DATE > (SELECT min(logged_at)::DATE FROM log_records)
GROUP BY ALL

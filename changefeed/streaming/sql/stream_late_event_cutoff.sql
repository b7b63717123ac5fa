-- uses: timely_events
SELECT window_start, window_end, wiki, count(*) AS edit_count FROM timely_events GROUP BY ALL

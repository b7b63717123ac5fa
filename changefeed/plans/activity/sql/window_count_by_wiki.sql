-- uses: valid_events
SELECT window_start, window_end, wiki, count(*) AS edit_count FROM valid_events GROUP BY ALL

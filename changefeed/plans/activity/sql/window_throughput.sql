-- uses: valid_events
SELECT window_start, window_end, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count,
       count(*) FILTER (bot IS NOT TRUE) AS human_edit_count
FROM valid_events
GROUP BY ALL

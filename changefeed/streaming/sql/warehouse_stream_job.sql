-- uses: series_events
SELECT series, window_start, window_end, name, count(*) AS edit_count,
       CASE series WHEN 'throughput' THEN count(*) FILTER (bot) END AS bot_edit_count
FROM series_events
GROUP BY series, window_start, window_end, name

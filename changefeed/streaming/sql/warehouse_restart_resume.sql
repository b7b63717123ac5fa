-- uses: series_events
WITH runs AS (
    SELECT *, logged_at::DATE = (SELECT min(logged_at)::DATE FROM log_records) AS in_first_run FROM series_events
)
SELECT series, window_start, window_end, name, count(*) AS edit_count,
       CASE series WHEN 'throughput' THEN count(*) FILTER (bot) END AS bot_edit_count
FROM runs
WHERE in_first_run
   OR (window_end <= (SELECT max(event_ts) FROM runs WHERE in_first_run) - INTERVAL 10 MINUTE) IS NOT TRUE
GROUP BY series, window_start, window_end, name

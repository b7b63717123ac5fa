-- uses: window_throughput
WITH reported AS (
    SELECT DISTINCT unnest(range(window_start, window_start + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS window_start
    FROM window_throughput
)
SELECT window_start, coalesce(edit_count, 0) AS edit_count, sum(edit_count) OVER trailing_hour / 12 AS moving_average,
       sum(bot_edit_count) OVER trailing_hour / sum(edit_count) OVER trailing_hour AS moving_bot_share
FROM reported LEFT JOIN window_throughput USING (window_start)
WINDOW trailing_hour AS (ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING)

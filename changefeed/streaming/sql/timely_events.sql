-- The events that are kept when the log arrives by half-days, with the end of their half-day.
-- uses: enriched_events
WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, logged_at) + INTERVAL 12 HOUR AS delivered_at FROM enriched_events
), deliveries AS (
    SELECT delivered_at,
           max(max(event_ts)) OVER (ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM delivered GROUP BY delivered_at
)
SELECT delivered.* FROM delivered JOIN deliveries USING (delivered_at)
WHERE (window_end + INTERVAL 10 MINUTE <= frontier) IS NOT TRUE

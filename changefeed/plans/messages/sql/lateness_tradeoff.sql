-- uses: valid_events
WITH slotted AS (
    SELECT window_end, event_ts, time_bucket(INTERVAL 30 SECOND, logged_at) AS slot FROM valid_events
), slots AS (
    SELECT slot, max(max(event_ts)) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM slotted GROUP BY slot
), events AS (
    SELECT window_end, frontier FROM slotted JOIN slots USING (slot)
)
SELECT limit_minutes, count(window_end) AS late_events, count(DISTINCT window_end) AS affected_windows,
       count(window_end) / (SELECT greatest(count(*), 1) FROM events) AS late_share
FROM (VALUES (0), (1), (5), (10), (30), (60)) AS limits(limit_minutes)
LEFT JOIN events ON window_end <= frontier - to_minutes(limit_minutes)
GROUP BY limit_minutes

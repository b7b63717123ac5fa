-- uses: valid_events
WITH neighbours AS (
    SELECT wiki, event_ts AS silent_from, lead(event_ts) OVER (PARTITION BY wiki ORDER BY event_ts) AS resumed_at
    FROM (SELECT DISTINCT wiki, event_ts FROM valid_events)
)
SELECT * FROM neighbours
WHERE silent_from + INTERVAL 30 MINUTE
      < coalesce(resumed_at, (SELECT max(event_ts) FROM valid_events) - INTERVAL 10 MINUTE)

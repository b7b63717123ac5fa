-- uses: valid_events
WITH marked AS (
    SELECT *, event_ts - INTERVAL 10 MINUTE > lag(event_ts) OVER (
        PARTITION BY wiki, title ORDER BY event_ts) AS follows_gap
    FROM valid_events WHERE title <> ''
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY wiki, title ORDER BY event_ts) AS burst_no FROM marked
)
SELECT wiki, title, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(*) AS edit_count,
       count(*) FILTER (bot) AS bot_edit_count
FROM numbered
GROUP BY wiki, title, burst_no
HAVING count(*) >= 5

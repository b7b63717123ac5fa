-- uses: valid_events
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY "user" ORDER BY event_ts) + INTERVAL 30 MINUTE AS follows_gap
    FROM valid_events WHERE "user" <> ''
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY "user" ORDER BY event_ts) AS session_no FROM marked
)
SELECT "user" AS editor, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS edit_count,
       count(*) FILTER (bot) AS bot_edit_count, count(DISTINCT wiki) AS wiki_count
FROM numbered
GROUP BY "user", session_no

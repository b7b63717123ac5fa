-- uses: human_events
WITH edits AS (
    SELECT *, editor <> lag(editor) OVER page AND editor = lag(editor, 2) OVER page AS is_comeback
    FROM human_events WHERE event_type = 'edit' AND title <> ''
    WINDOW page AS (PARTITION BY wiki, title ORDER BY event_ts, message_id)
)
SELECT wiki, title, count(*) FILTER (is_comeback) AS comebacks, count(*) AS edit_count,
       count(DISTINCT editor) AS editor_count, max(event_ts) FILTER (is_comeback) AS last_comeback_ts
FROM edits
GROUP BY wiki, title
HAVING comebacks >= 3

-- uses: valid_events
WITH busy AS (
    SELECT window_start, wiki, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count
    FROM valid_events GROUP BY ALL HAVING count(*) >= 10
), compared AS (
    SELECT *, (SELECT count(*) FROM valid_events e
               WHERE e.wiki = busy.wiki AND e.event_ts < busy.window_start
                 AND e.event_ts >= busy.window_start - INTERVAL 1 HOUR) AS prior_count
    FROM busy
)
SELECT * FROM compared WHERE 4 * edit_count > prior_count

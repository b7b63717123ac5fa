-- uses: valid_events
WITH RECURSIVE renames AS (
    SELECT message_id, wiki, title AS old_title, comment[14:-3] AS new_title, event_ts
    FROM valid_events WHERE event_type = 'log' AND title <> '' AND comment LIKE 'renamed to [[_%]]'
), links AS (
    SELECT *, (SELECT first(n.message_id ORDER BY n.event_ts, n.message_id) FROM renames n
               WHERE n.wiki = r.wiki AND n.old_title = r.new_title AND n.event_ts > r.event_ts) AS successor
    FROM renames r
), walks AS (
    SELECT message_id, wiki, old_title, new_title, new_title AS final_title, 0::BIGINT AS later_renames, successor
    FROM links
    UNION ALL
    SELECT w.message_id, w.wiki, w.old_title, w.new_title, n.new_title, w.later_renames + 1, n.successor
    FROM walks w JOIN links n ON n.message_id = w.successor
)
SELECT * EXCLUDE (successor) FROM walks WHERE successor IS NULL

-- uses: valid_events
SELECT event_ts::DATE AS event_day, wiki,
       row_number() OVER (PARTITION BY event_ts::DATE, wiki ORDER BY count(*) DESC, title)::INTEGER AS position, title,
       count(*) AS edit_count, count(DISTINCT "user") FILTER ("user" <> '') AS editor_count,
       max(event_ts) AS last_event_ts
FROM valid_events
WHERE title <> ''
GROUP BY event_ts::DATE, wiki, title
QUALIFY position <= 10

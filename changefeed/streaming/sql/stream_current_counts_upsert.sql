-- uses: valid_events
SELECT event_ts::DATE AS event_day, wiki, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count,
       max(event_ts) AS last_event_ts
FROM valid_events
GROUP BY ALL

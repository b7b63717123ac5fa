-- uses: valid_events
SELECT wiki, coalesce(event_type, 'unknown') AS event_type, coalesce(namespace_id, 0) AS namespace_id,
       count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count, count(*) FILTER (minor) AS minor_edit_count,
       count(*) FILTER (bot) / count(*) AS bot_share, count(*) / sum(count(*)) OVER (PARTITION BY wiki) AS wiki_share
FROM valid_events
GROUP BY 1, 2, 3

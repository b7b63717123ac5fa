-- uses: enriched_events
WITH named AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, bot,
           unnest(['project_family', 'language', 'region']) AS dimension,
           unnest([project_family, language, region]) AS name
    FROM enriched_events
)
SELECT hour_start, dimension, name, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start, dimension) AS share
FROM named
GROUP BY hour_start, dimension, name

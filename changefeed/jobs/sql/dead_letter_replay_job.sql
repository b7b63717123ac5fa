-- uses: judged_records, lookup_publish
WITH events AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, bot, verdict <> 'valid' AS is_recovered,
           unnest(['throughput', 'by_wiki', 'project_family']) AS series,
           unnest(['all', wiki, coalesce(project_family, 'Other')]) AS name
    FROM judged_records LEFT JOIN lookup_publish USING (wiki)
    WHERE schema_version IN ('1.0', '1.1', '2.0') AND event_ts IS NOT NULL AND wiki <> ''
)
SELECT series, window_start, name, count(*) AS edit_count,
       CASE series WHEN 'throughput' THEN count(*) FILTER (bot) END AS bot_edit_count,
       count(*) FILTER (is_recovered) AS recovered_events
FROM events
GROUP BY series, window_start, name
HAVING recovered_events > 0

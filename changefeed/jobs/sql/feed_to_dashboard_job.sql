-- uses: feed_messages, lookup_publish
WITH events AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, try_cast(rtrim(event_time, 'Z') AS TIMESTAMP)) AS window_start, bot,
           unnest(['throughput', 'by_wiki', 'project_family']) AS series,
           unnest(['all', wiki, coalesce(project_family, 'Other')]) AS name
    FROM feed_messages LEFT JOIN lookup_publish USING (wiki)
    WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z')
      AND event_time NOT LIKE '0000%'
), exported AS (
    SELECT series, window_start, name, count(*) AS edit_count,
           CASE series WHEN 'throughput' THEN count(*) FILTER (bot) END AS bot_edit_count,
           row_number() OVER (PARTITION BY series ORDER BY CASE WHEN series <> 'throughput' THEN count(*) END DESC,
                                                           window_start DESC, name) AS line_no
    FROM events WHERE window_start IS NOT NULL GROUP BY series, window_start, name
    QUALIFY line_no <= CASE series WHEN 'throughput' THEN 100 ELSE 25 END
)
SELECT series,
       row_number() OVER (
           PARTITION BY series ORDER BY if(series = 'throughput', -line_no, line_no))::INTEGER AS position,
       window_start, name, edit_count, bot_edit_count, edit_count - bot_edit_count AS human_edit_count
FROM exported

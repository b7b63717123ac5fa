-- uses: feed_messages, lookup_publish
WITH messages AS (
    SELECT time_bucket(INTERVAL 3 HOUR, received_at) AS delivery_start, wiki, coalesce(project_family, 'Other') AS family,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z')
                     AND event_time NOT LIKE '0000%'
                THEN try_cast(rtrim(event_time, 'Z') AS TIMESTAMP) END AS event_ts,
           time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
    FROM feed_messages LEFT JOIN lookup_publish USING (wiki)
), frontiers AS (
    SELECT delivery_start, max(max(event_ts)) OVER (
        ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM messages GROUP BY delivery_start
), judged AS (
    SELECT *, CASE WHEN event_ts IS NULL THEN 'rejected' WHEN window_start + INTERVAL 15 MINUTE <= frontier THEN 'late'
                   ELSE 'counted' END AS fate
    FROM messages JOIN frontiers USING (delivery_start)
), deliveries AS (
    SELECT time_bucket(INTERVAL 3 HOUR, make_timestamp(epoch_us(received_at))) AS delivery_start, count(*) AS lines_read
    FROM feed_lines GROUP BY delivery_start
)
SELECT delivery_start, lines_read, count(fate) AS published_messages,
       (sum(count(fate)) OVER (ORDER BY delivery_start ROWS UNBOUNDED PRECEDING))::BIGINT AS published_total,
       count(*) FILTER (fate = 'rejected') AS rejected_messages, count(*) FILTER (fate = 'late') AS late_events,
       count(*) FILTER (fate = 'counted') AS counted_events,
       count(DISTINCT window_start) FILTER (fate = 'counted') AS throughput_rows,
       count(DISTINCT (window_start, wiki)) FILTER (fate = 'counted') AS by_wiki_rows,
       count(DISTINCT (window_start, family)) FILTER (fate = 'counted') AS project_family_rows
FROM deliveries LEFT JOIN judged USING (delivery_start)
GROUP BY delivery_start, lines_read

-- uses: feed_event_extract
WITH objects AS (
    SELECT received_at, 'event' AS scope, event_json::JSON AS object FROM feed_event_extract
    UNION ALL
    SELECT received_at, 'meta', json_extract(event_json, '$.meta') FROM feed_event_extract
    WHERE json_type(event_json, '$.meta') = 'OBJECT'
)
SELECT scope, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS event_count, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM objects, json_each(object) AS member
GROUP BY ALL

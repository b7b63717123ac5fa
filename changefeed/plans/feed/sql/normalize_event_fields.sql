-- uses: feed_event_extract
WITH events AS (
    SELECT line_id, event_json AS e, ['null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}'] AS falsy
    FROM feed_event_extract
)
SELECT line_id,
       CASE WHEN json_type(e, '$.meta.domain') = 'VARCHAR' AND (e ->> '$.meta.domain') <> ''
            THEN e ->> '$.meta.domain' ELSE 'unknown' END AS wiki,
       CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN e ->> '$.title' ELSE '' END AS title,
       coalesce(CASE json_type(e, '$.namespace')
           WHEN 'BOOLEAN' THEN (e ->> '$.namespace')::BOOLEAN::INTEGER
           WHEN 'VARCHAR' THEN try_cast(
               regexp_extract(e ->> '$.namespace', '^[\s\v\x{85}\pZ]*([+-]?[0-9]+)[\s\v\x{85}\pZ]*$', 1) AS INTEGER)
           ELSE try_cast(trunc(try_cast(e ->> '$.namespace' AS DOUBLE)) AS INTEGER)
       END, 0) AS namespace_id,
       CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' ELSE 'unknown' END AS event_type,
       e ->> '$.user' AS "user",
       coalesce(NOT list_contains(falsy, json_extract(e, '$.bot')::VARCHAR), false) AS bot,
       coalesce(NOT list_contains(falsy, json_extract(e, '$.minor')::VARCHAR), false) AS minor,
       CASE WHEN json_type(e, '$.comment') = 'VARCHAR' AND length(e ->> '$.comment') > 2048
            THEN left(e ->> '$.comment', 2048) || '…' ELSE e ->> '$.comment' END AS comment,
       e ->> '$.meta.uri' AS meta_uri
FROM events

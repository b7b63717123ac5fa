-- uses: feed_event_extract
WITH candidates AS (
    SELECT line_id, received_at,
           CASE WHEN json_type(event_json, '$.meta.dt') = 'VARCHAR' THEN nullif(replace(
               regexp_replace(event_json ->> '$.meta.dt', '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
               ' ', 'T'), '')
           END AS stated,
           CASE WHEN json_type(event_json, '$.timestamp') = 'BOOLEAN'
                    THEN (event_json ->> '$.timestamp')::BOOLEAN::INTEGER::VARCHAR
                WHEN json_type(event_json, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(event_json ->> '$.timestamp', '[0-9]+')
                    THEN event_json ->> '$.timestamp'
           END AS seconds
    FROM feed_event_extract
), chosen AS (
    SELECT *, try_cast(seconds AS DECIMAL(30, 15)) AS exact_seconds,
           CASE WHEN stated LIKE '%Z' OR stated LIKE '%+%' OR stated LIKE '%T%' THEN 'dt'
                WHEN stated IS NULL AND seconds IS NOT NULL THEN 'epoch'
                ELSE 'clock' END AS time_source
    FROM candidates
)
SELECT line_id,
       CASE WHEN time_source = 'clock' THEN strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ')
            WHEN stated LIKE '%Z' THEN stated
            WHEN time_source = 'dt' THEN split_part(stated, '+', 1) || 'Z'
            WHEN exact_seconds >= -62135596800 AND exact_seconds < 253402300800
                THEN strftime(epoch_ms(floor(exact_seconds * 1000)::BIGINT), '%Y-%m-%dT%H:%M:%S.%gZ')
       END AS event_time,
       time_source
FROM chosen

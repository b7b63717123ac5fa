-- uses: log_records
SELECT message_id, object ->> 'event_time' AS event_time, object ->> 'ingest_time' AS ingest_time,
       object ->> 'source' AS source, object ->> 'schema_version' AS schema_version, object ->> 'wiki' AS wiki,
       object ->> 'title' AS title,
       CASE WHEN json_type(object, 'namespace_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'namespace_id' AS INTEGER) END AS namespace_id,
       object ->> 'event_type' AS event_type, object ->> 'user' AS "user",
       CASE WHEN json_type(object, 'bot') = 'BOOLEAN' THEN (object ->> 'bot') = 'true' END AS bot,
       CASE WHEN json_type(object, 'minor') = 'BOOLEAN' THEN (object ->> 'minor') = 'true' END AS minor,
       object ->> 'comment' AS comment, object ->> 'meta_uri' AS meta_uri
FROM log_records

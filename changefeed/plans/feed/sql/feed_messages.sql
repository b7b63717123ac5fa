-- The message made from every feed event.
-- uses: resolve_event_time, normalize_event_fields
SELECT line_id, received_at, wiki AS message_key, event_time,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS ingest_time, 'example.changefeed' AS source,
       '1.0' AS schema_version, wiki, title, namespace_id, event_type, "user", bot, minor, comment, meta_uri
FROM feed_event_extract JOIN resolve_event_time USING (line_id) JOIN normalize_event_fields USING (line_id)

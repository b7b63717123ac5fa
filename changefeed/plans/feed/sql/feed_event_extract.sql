-- uses: feed_payloads
SELECT line_id, connection_id, received_at, CASE WHEN is_event THEN payload END AS event_json
FROM feed_payloads
WHERE is_event

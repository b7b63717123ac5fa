-- uses: feed_messages
SELECT * EXCLUDE (line_id, received_at) FROM feed_messages

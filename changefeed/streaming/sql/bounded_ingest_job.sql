-- uses: feed_messages
SELECT row_number() OVER (ORDER BY received_at, line_id)::INTEGER AS position, * EXCLUDE (line_id, received_at)
FROM feed_messages
QUALIFY position <= 5

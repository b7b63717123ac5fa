-- uses: feed_payloads
SELECT connection_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) FILTER (is_event) AS event_lines,
       count(*) FILTER (payload IN ('', '[DONE]')) AS empty_data_lines,
       count(*) FILTER (payload NOT IN ('', '[DONE]') AND NOT is_event) AS bad_data_lines,
       count(*) FILTER (payload IS NULL) AS other_lines
FROM feed_payloads
GROUP BY connection_id

-- uses: judged_records
SELECT first(message_id ORDER BY logged_at, message_id) AS first_message_id, count(*) AS copies,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       CASE WHEN verdict = 'valid' THEN count(*) - 1 ELSE 0 END AS overcount
FROM judged_records
WHERE octet_length(payload) > 0
GROUP BY payload, verdict
HAVING count(*) > 1

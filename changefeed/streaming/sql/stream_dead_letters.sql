-- uses: judged_records
SELECT date_trunc('hour', logged_at) AS hour_start, verdict, count(*) AS record_count,
       min(message_id) AS first_message_id
FROM judged_records
GROUP BY ALL

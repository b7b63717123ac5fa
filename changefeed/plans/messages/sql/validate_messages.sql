-- uses: judged_records
SELECT message_id, verdict, CASE WHEN verdict = 'valid' THEN event_ts END AS event_ts,
       CASE WHEN verdict = 'valid' THEN wiki END AS wiki
FROM judged_records

-- The valid events with their 5-minute window and their delay until they were logged.
-- uses: judged_records
SELECT * EXCLUDE (payload, object, verdict), time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end,
       epoch_us(logged_at) // 1000 - epoch_ms(event_ts) AS lag_ms
FROM judged_records
WHERE verdict = 'valid'

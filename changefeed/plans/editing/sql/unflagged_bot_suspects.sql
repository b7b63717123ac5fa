-- uses: human_events
WITH rates AS (
    SELECT editor, event_ts, count(*) OVER (
        PARTITION BY editor ORDER BY epoch_ms(event_ts) RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS rate
    FROM human_events
)
SELECT editor, max(rate) AS peak_rate, first(event_ts ORDER BY rate DESC, event_ts) AS peak_start,
       count(*) AS edit_count
FROM rates
GROUP BY editor
HAVING max(rate) >= 10

-- uses: valid_events
WITH period AS (
    SELECT generate_series(date_trunc('hour', min(logged_at)), max(logged_at), INTERVAL 1 HOUR) AS hours
    FROM log_records
), counts AS (
    SELECT wiki, date_trunc('hour', event_ts) AS hour_start, count(*) AS events
    FROM valid_events WHERE date_trunc('hour', event_ts) IN (SELECT unnest(hours) FROM period) GROUP BY ALL
), points AS (
    SELECT wiki, row_number() OVER (PARTITION BY wiki ORDER BY hour_start) AS x, coalesce(events, 0) AS y
    FROM (SELECT wiki, unnest((SELECT hours FROM period)) AS hour_start FROM (SELECT DISTINCT wiki FROM counts))
    LEFT JOIN counts USING (wiki, hour_start)
), fits AS (
    SELECT wiki, sum(y)::BIGINT AS edit_count, count(*) * sum(x * y) - sum(x) * sum(y) AS covariance,
           count(*) * sum(x * x) - sum(x) * sum(x) AS variance
    FROM points GROUP BY wiki
)
SELECT wiki, edit_count, CASE WHEN covariance = 0 THEN 0 ELSE covariance / variance END AS slope,
       CASE sign(covariance) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END AS direction
FROM fits

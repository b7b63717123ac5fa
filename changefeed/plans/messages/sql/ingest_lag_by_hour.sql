-- uses: valid_events
WITH hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS n, list(lag_ms ORDER BY lag_ms) AS lags,
           count(*) FILTER (event_ts > logged_at + INTERVAL 10 MINUTE) AS future_events
    FROM valid_events GROUP BY 1
)
SELECT hour_start, n AS event_count, lags[1] AS min_lag_ms, lags[(50 * n + 99) // 100] AS p50_lag_ms,
       lags[(95 * n + 99) // 100] AS p95_lag_ms, lags[(99 * n + 99) // 100] AS p99_lag_ms, lags[n] AS max_lag_ms,
       future_events
FROM hours

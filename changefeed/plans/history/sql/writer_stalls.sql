-- uses: stored_counts
WITH writes AS (
    SELECT series, lag(batch_written_at) OVER (PARTITION BY series ORDER BY batch_written_at) AS stalled_from,
           batch_written_at AS resumed_at, count(*) AS catch_up_rows
    FROM stored_counts GROUP BY series, batch_written_at
)
SELECT series, stalled_from, resumed_at, (epoch_us(resumed_at) - epoch_us(stalled_from)) // 1000 AS gap_ms,
       catch_up_rows
FROM writes
WHERE resumed_at > stalled_from + INTERVAL 120 SECOND

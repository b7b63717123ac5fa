-- uses: stored_counts
WITH steps AS (
    SELECT series, window_start, name, batch_written_at, count(*) AS stored_rows, max(edit_count) AS highest,
           lag(max(edit_count)) OVER (PARTITION BY series, window_start, name ORDER BY batch_written_at) AS previous
    FROM stored_counts GROUP BY series, window_start, name, batch_written_at
)
SELECT series, window_start, name, count(*) AS versions, (sum(stored_rows) - count(*))::BIGINT AS extra_rows,
       count(*) FILTER (highest = previous) AS unchanged_steps, count(*) FILTER (highest < previous) AS falling_steps,
       max(highest) AS peak_count, arg_max(highest, batch_written_at) AS current_count
FROM steps
GROUP BY series, window_start, name
HAVING extra_rows + unchanged_steps + falling_steps > 0

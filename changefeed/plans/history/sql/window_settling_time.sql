-- uses: current_counts
WITH delays AS (
    SELECT name, greatest(
        (epoch_us(min(s.batch_written_at)) - epoch_us(window_start + INTERVAL 5 MINUTE)) // 1000, 0) AS delay
    FROM stored_counts s JOIN current_counts USING (series, window_start, name, edit_count)
    WHERE series = 'by_wiki' GROUP BY name, window_start
)
SELECT name AS wiki, count(*) AS window_count, count(*) FILTER (delay > 0) AS revised_windows,
       avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM delays
GROUP BY name

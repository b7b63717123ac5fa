-- uses: recent_counts
SELECT position, window_start, window_end, edit_count, bot_edit_count, batch_written_at
FROM recent_counts
WHERE series = 'throughput'

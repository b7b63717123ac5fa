-- uses: current_counts
SELECT series, window_start, name, window_end, edit_count, bot_edit_count, batch_written_at, stored_rows
FROM current_counts

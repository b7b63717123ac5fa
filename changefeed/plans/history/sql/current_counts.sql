-- The newest row of every key, with the number of rows that the key has.
-- uses: stored_counts
SELECT *, count(*) OVER (PARTITION BY series, window_start, name) AS stored_rows
FROM stored_counts
QUALIFY row_number() OVER (
    PARTITION BY series, window_start, name
    ORDER BY batch_written_at DESC, edit_count DESC, bot_edit_count DESC NULLS LAST, window_end DESC NULLS LAST) = 1

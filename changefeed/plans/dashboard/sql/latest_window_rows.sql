-- uses: stored_counts
SELECT row_number() OVER (ORDER BY window_start DESC, batch_written_at DESC, edit_count DESC,
                                   bot_edit_count DESC NULLS LAST, window_end DESC NULLS LAST)::INTEGER AS position,
       window_start, window_end, edit_count, bot_edit_count, batch_written_at
FROM stored_counts
WHERE series = 'throughput'
QUALIFY position <= 48

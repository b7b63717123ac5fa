-- The most recently written rows of each history, numbered: 100 for throughput and 25 for the others.
-- uses: stored_counts
SELECT *, row_number() OVER (
    PARTITION BY series
    ORDER BY batch_written_at DESC, CASE WHEN series <> 'throughput' THEN edit_count END DESC, window_start DESC, name,
             edit_count DESC, bot_edit_count DESC NULLS LAST, window_end DESC NULLS LAST)::INTEGER AS position
FROM stored_counts
QUALIFY position <= CASE series WHEN 'throughput' THEN 100 ELSE 25 END

-- uses: stored_counts
SELECT * FROM stored_counts QUALIFY batch_written_at = max(batch_written_at) OVER (PARTITION BY series)

-- uses: stored_counts
WITH halves AS (
    SELECT *, 2 * epoch_us(batch_written_at)
              <= min(epoch_us(batch_written_at)) OVER () + max(epoch_us(batch_written_at)) OVER () AS is_old
    FROM stored_counts WHERE series = 'by_wiki'
)
SELECT window_start, name AS wiki, first(edit_count ORDER BY batch_written_at DESC, edit_count DESC) AS edit_count,
       max(batch_written_at) AS batch_written_at,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS outcome
FROM halves
GROUP BY window_start, name

-- uses: snapshot_csv_scan
WITH listed AS (
    SELECT * FROM snapshot_csv_scan
    QUALIFY series = 'throughput'
         OR coalesce(batch_written_at, '') = max(coalesce(batch_written_at, '')) OVER (PARTITION BY export_id, series)
)
SELECT export_id, series,
       row_number() OVER (
           PARTITION BY export_id, series
           ORDER BY CASE WHEN series = 'throughput' THEN coalesce(window_start, '') END,
                    CASE WHEN series <> 'throughput' THEN edit_count END DESC, row_no)::INTEGER AS position,
       name, window_start, window_end, batch_written_at, edit_count, bot_edit_count, human_edit_count
FROM listed

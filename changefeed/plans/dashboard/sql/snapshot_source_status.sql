-- uses: chosen_snapshots
SELECT export_id, series, file_path, make_timestamp(epoch_us(modified_at)) AS updated_at, using_fallback
FROM chosen_snapshots

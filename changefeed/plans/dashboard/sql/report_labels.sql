-- uses: snapshot_csv_scan
WITH snapshot_rows AS (
    SELECT *, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?' AS time_pattern FROM snapshot_csv_scan
)
SELECT export_id, series, row_no,
       CASE WHEN coalesce(window_start, '') = '' THEN 'n/a'
            WHEN regexp_full_match(window_start, time_pattern) AND year(try_cast(window_start[:10] AS DATE)) > 0
            THEN window_start[12:16] ELSE window_start END AS window_label,
       CASE WHEN coalesce(batch_written_at, '') = '' THEN 'n/a'
            WHEN regexp_full_match(batch_written_at, time_pattern) AND year(try_cast(batch_written_at[:10] AS DATE)) > 0
            THEN batch_written_at[12:19] ELSE batch_written_at END AS written_label,
       format('{:,}', edit_count) AS count_label,
       CASE series WHEN 'throughput' THEN round(
           printf('%.20f', coalesce(bot_edit_count / nullif(edit_count, 0), 0) * 100)::DECIMAL(38, 20), 1) || '%'
       END AS percent_label
FROM snapshot_rows

-- uses: warehouse_stream_job
SELECT series,
       row_number() OVER (PARTITION BY series ORDER BY window_start DESC, edit_count DESC, name)::INTEGER AS position,
       * EXCLUDE (series)
FROM warehouse_stream_job
WHERE series <> 'project_family'
QUALIFY position <= 20

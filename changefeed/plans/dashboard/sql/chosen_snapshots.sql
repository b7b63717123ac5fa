-- The file, with its text, that each export uses for each series.
WITH wanted AS (
    SELECT DISTINCT export_id, unnest(['throughput', 'by_wiki', 'project_family']) AS series FROM snapshot_files
)
SELECT w.export_id, series,
       coalesce(s.file_path, f.file_path, 'exports/' || w.export_id || '/' || series || '_latest.csv') AS file_path,
       coalesce(s.modified_at, f.modified_at) AS modified_at, f.file_path IS NOT NULL AS using_fallback,
       coalesce(s.file_text, f.file_text) AS file_text
FROM wanted w
LEFT JOIN snapshot_files s ON s.export_id = w.export_id AND s.file_name = series || '_latest.csv'
LEFT JOIN fallback_files f ON s.file_path IS NULL AND f.file_name = series || '_sample.csv'

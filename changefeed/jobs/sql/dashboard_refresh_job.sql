-- uses: dashboard_report_job, snapshot_source_status
WITH exports AS (
    SELECT export_id, make_timestamp(max(epoch_us(modified_at))) AS exported_at
    FROM snapshot_files
    WHERE file_name IN ('throughput_latest.csv', 'by_wiki_latest.csv', 'project_family_latest.csv')
    GROUP BY export_id
), refreshes AS (
    SELECT 1 AS refresh_no, first(export_id ORDER BY exported_at DESC, export_id DESC) AS export_id
    FROM exports WHERE exported_at::DATE = (SELECT min(exported_at)::DATE FROM exports)
    UNION ALL
    SELECT 2, first(export_id ORDER BY exported_at DESC, export_id DESC) FROM exports
)
SELECT refresh_no, series, export_id, file_path, updated_at, using_fallback,
       CASE series WHEN 'throughput' THEN throughput_rows WHEN 'by_wiki' THEN by_wiki_rows
                   ELSE project_family_rows END AS list_rows,
       CASE series WHEN 'throughput' THEN latest_edit_count WHEN 'by_wiki' THEN top_wiki_edit_count
                   ELSE top_project_family_edit_count END AS headline_count
FROM refreshes JOIN dashboard_report_job USING (export_id) JOIN snapshot_source_status USING (export_id)

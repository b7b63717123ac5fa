-- uses: snapshot_csv_scan
WITH marked AS (
    SELECT *, coalesce(batch_written_at, '') = max(coalesce(batch_written_at, '')) OVER (PARTITION BY export_id, series)
              AS is_newest
    FROM snapshot_csv_scan
), reports AS (
    SELECT export_id, count(*) FILTER (series = 'throughput') AS throughput_rows,
           count(*) FILTER (series = 'by_wiki' AND is_newest) AS by_wiki_rows,
           count(*) FILTER (series = 'project_family' AND is_newest) AS project_family_rows,
           first(marked ORDER BY coalesce(window_start, ''), row_no) FILTER (series = 'throughput' AND is_newest) AS t,
           first(marked ORDER BY edit_count DESC, row_no) FILTER (series = 'by_wiki' AND is_newest) AS w,
           first(marked ORDER BY edit_count DESC, row_no) FILTER (series = 'project_family' AND is_newest) AS f
    FROM (SELECT DISTINCT export_id FROM snapshot_files) LEFT JOIN marked USING (export_id)
    GROUP BY export_id
)
SELECT export_id, throughput_rows, by_wiki_rows, project_family_rows, t.window_start AS latest_window_start,
       t.window_end AS latest_window_end, coalesce(t.batch_written_at, w.batch_written_at) AS latest_batch_written_at,
       coalesce(t.edit_count, 0) AS latest_edit_count, coalesce(t.bot_edit_count, 0) AS latest_bot_edit_count,
       coalesce(t.human_edit_count, 0) AS latest_human_edit_count,
       coalesce(round(printf('%.20f', t.bot_edit_count / nullif(t.edit_count, 0) * 100)::DECIMAL(38, 20), 1), 0)::DOUBLE
           AS latest_bot_percentage,
       w.name AS top_wiki, coalesce(w.edit_count, 0) AS top_wiki_edit_count,
       f.name AS top_project_family, coalesce(f.edit_count, 0) AS top_project_family_edit_count
FROM reports

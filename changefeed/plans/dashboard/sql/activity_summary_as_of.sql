-- uses: stored_counts
WITH writes AS (
    SELECT * FROM stored_counts WHERE series = 'throughput'
    QUALIFY row_number() OVER (PARTITION BY batch_written_at ORDER BY window_start, edit_count DESC) = 1
), leaders AS (
    SELECT * FROM stored_counts
    QUALIFY row_number() OVER (
        PARTITION BY series, batch_written_at ORDER BY edit_count DESC, window_start DESC, name) = 1
)
SELECT t.batch_written_at AS as_of, t.window_start AS latest_window_start, t.edit_count AS latest_edit_count,
       w.name AS top_wiki, coalesce(w.edit_count, 0) AS top_wiki_edit_count,
       f.name AS top_project_family, coalesce(f.edit_count, 0) AS top_project_family_edit_count
FROM writes t
ASOF LEFT JOIN (FROM leaders WHERE series = 'by_wiki') w ON t.batch_written_at >= w.batch_written_at
ASOF LEFT JOIN (FROM leaders WHERE series = 'project_family') f ON t.batch_written_at >= f.batch_written_at

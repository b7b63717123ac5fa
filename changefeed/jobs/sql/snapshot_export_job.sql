-- uses: recent_counts
SELECT series, 0 AS line_no, 'window_start,window_end,' || middle || ',batch_written_at' AS line
FROM (VALUES ('throughput', 'edit_count,bot_edit_count'), ('by_wiki', 'wiki,edit_count'),
             ('project_family', 'project_family,edit_count')) AS headers(series, middle)
UNION ALL
SELECT series, position, concat(
    replace(window_start::VARCHAR, ' ', 'T'), ',', replace(window_end::VARCHAR, ' ', 'T'), ',',
    CASE WHEN series = 'throughput' THEN concat(edit_count, ',', bot_edit_count)
         WHEN regexp_matches(name, '^$|[,"\r\n]') THEN concat('"', replace(name, '"', '""'), '",', edit_count)
         ELSE concat(name, ',', edit_count) END,
    ',', replace(batch_written_at::VARCHAR, ' ', 'T'))
FROM recent_counts

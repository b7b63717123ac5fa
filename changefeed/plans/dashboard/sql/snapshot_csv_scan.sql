-- uses: chosen_snapshots
WITH files AS (
    SELECT export_id, series, regexp_extract_all(file_text, '[^\s\v\x{85}\pZ](?:[^\n]*[^\s\v\x{85}\pZ])?') AS lines
    FROM chosen_snapshots
), records AS (
    SELECT export_id, series, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells,
           generate_subscripts(lines[2:], 1)::INTEGER AS row_no
    FROM files
), cells AS (
    SELECT export_id, series, row_no, cells, generate_subscripts(header, 1) AS place,
           regexp_replace(unnest(header), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS heading
    FROM records
), bound AS (
    SELECT *, coalesce(cells[place], '') AS text,
           try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number
    FROM cells QUALIFY place = max(place) OVER (PARTITION BY export_id, series, heading)
)
SELECT export_id, series, row_no, max(text) FILTER (heading = 'window_start') AS window_start,
       max(text) FILTER (heading = 'window_end') AS window_end,
       CASE series WHEN 'throughput' THEN 'all' WHEN 'by_wiki' THEN max(text) FILTER (heading = 'wiki')
                   ELSE max(text) FILTER (heading = 'project_family') END AS name,
       coalesce(max(number) FILTER (heading = 'edit_count'), 0) AS edit_count,
       CASE series WHEN 'throughput' THEN coalesce(max(number) FILTER (heading = 'bot_edit_count'), 0)
       END AS bot_edit_count,
       CASE series WHEN 'throughput' THEN greatest(edit_count - bot_edit_count, 0) END AS human_edit_count,
       max(text) FILTER (heading = 'batch_written_at') AS batch_written_at
FROM bound
GROUP BY export_id, series, row_no

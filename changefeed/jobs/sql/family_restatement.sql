-- uses: current_counts, lookup_publish
WITH restated AS (
    SELECT window_start, coalesce(project_family, 'Other') AS name, sum(edit_count)::BIGINT AS events
    FROM current_counts LEFT JOIN lookup_publish ON wiki = name WHERE series = 'by_wiki' GROUP BY 1, 2
)
SELECT window_start, name AS project_family, coalesce(edit_count, 0) AS stored_count,
       coalesce(events, 0) AS restated_count, restated_count - stored_count AS difference
FROM (FROM current_counts WHERE series = 'project_family') FULL JOIN restated USING (window_start, name)

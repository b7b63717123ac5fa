-- uses: stored_counts
WITH layouts(series, names, types) AS (VALUES
    ('throughput', ['edit_count', 'bot_edit_count'], ['bigint', 'bigint']),
    ('by_wiki', ['wiki', 'edit_count'], ['string', 'bigint']),
    ('project_family', ['project_family', 'edit_count'], ['string', 'bigint'])
), table_columns AS (
    SELECT series, unnest([1, 2, 3, 4, 5]) AS position,
           unnest(['window_start', 'window_end'] || names || ['batch_written_at']) AS column_name,
           unnest(['timestamp', 'timestamp'] || types || ['timestamp']) AS data_type
    FROM layouts
)
SELECT series, position, column_name, data_type, count(name) AS row_count,
       count(name) FILTER (column_name = 'window_end' AND window_end IS NULL
                           OR column_name = 'bot_edit_count' AND bot_edit_count IS NULL) AS null_count
FROM table_columns LEFT JOIN stored_counts USING (series)
GROUP BY series, position, column_name, data_type

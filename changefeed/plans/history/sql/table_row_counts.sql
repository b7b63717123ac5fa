-- uses: stored_counts
SELECT series, count(name) AS row_count, count(DISTINCT (window_start, name)) FILTER (name IS NOT NULL) AS key_count,
       count(DISTINCT batch_written_at) AS batch_count, max(batch_written_at) AS newest_written_at
FROM (VALUES ('throughput'), ('by_wiki'), ('project_family')) AS all_series(series)
LEFT JOIN stored_counts USING (series)
GROUP BY series

-- uses: current_counts
SELECT window_start, (sum(edit_count) FILTER (series = 'throughput'))::BIGINT AS throughput_count,
       (sum(edit_count) FILTER (series = 'by_wiki'))::BIGINT AS wiki_total,
       (sum(edit_count) FILTER (series = 'project_family'))::BIGINT AS family_total,
       CASE WHEN count(DISTINCT series) < 3 THEN 'missing'
            WHEN throughput_count = wiki_total AND wiki_total = family_total THEN 'ok' ELSE 'differs' END AS status
FROM current_counts
GROUP BY window_start

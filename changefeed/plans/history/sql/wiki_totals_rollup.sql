-- uses: current_counts
SELECT grain, date_trunc(grain, window_start) AS period_start, name AS wiki, sum(edit_count)::BIGINT AS edit_count,
       count(*) AS window_count, max(edit_count) AS peak_count,
       first(window_start ORDER BY edit_count DESC, window_start) AS peak_window_start
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM current_counts WHERE series = 'by_wiki')
GROUP BY 1, 2, 3

-- uses: current_counts
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY edit_count DESC, name)::INTEGER AS position,
       name AS wiki, edit_count, edit_count / nullif(sum(edit_count) OVER (PARTITION BY window_start), 0) AS share
FROM current_counts
WHERE series = 'by_wiki'
QUALIFY position <= 15

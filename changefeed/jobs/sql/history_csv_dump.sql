-- uses: stored_counts
SELECT replace(window_start::VARCHAR, ' ', 'T') AS window_start, replace(window_end::VARCHAR, ' ', 'T') AS window_end,
       name AS wiki, edit_count, replace(batch_written_at::VARCHAR, ' ', 'T') AS batch_written_at
FROM stored_counts
WHERE series = 'by_wiki'

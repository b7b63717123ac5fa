-- uses: recent_counts
SELECT position, window_start, window_end, name AS wiki, edit_count, batch_written_at
FROM recent_counts
WHERE series = 'by_wiki'

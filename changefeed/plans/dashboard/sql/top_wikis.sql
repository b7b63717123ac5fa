-- uses: latest_batch_rows
SELECT row_number() OVER (ORDER BY edit_count DESC, window_start DESC, name)::INTEGER AS position, name AS wiki,
       window_start, edit_count, batch_written_at
FROM latest_batch_rows
WHERE series = 'by_wiki'
QUALIFY position <= 15

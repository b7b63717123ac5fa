-- uses: window_count_by_wiki, stream_late_event_cutoff
SELECT window_start, wiki, coalesce(timely.edit_count, 0) AS stored_count, whole.edit_count,
       whole.edit_count - stored_count AS recovered_events
FROM window_count_by_wiki whole LEFT JOIN stream_late_event_cutoff timely USING (window_start, wiki)
WHERE recovered_events > 0

-- uses: enriched_events
SELECT window_start, window_end, project_family, count(*) AS edit_count FROM enriched_events GROUP BY ALL

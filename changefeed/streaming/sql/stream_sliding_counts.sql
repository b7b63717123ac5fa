-- uses: enriched_events
SELECT window_start - to_minutes(earlier) AS window_start, window_start + to_minutes(15 - earlier) AS window_end,
       project_family, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edit_count
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM enriched_events)
GROUP BY 1, 2, 3

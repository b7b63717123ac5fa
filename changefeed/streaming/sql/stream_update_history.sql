-- uses: timely_events
SELECT window_start, window_end, project_family,
       (sum(count(*)) OVER (PARTITION BY window_start, project_family ORDER BY delivered_at))::BIGINT AS edit_count,
       delivered_at AS batch_written_at
FROM timely_events
GROUP BY window_start, window_end, project_family, delivered_at

-- uses: valid_events
WITH daily AS (
    SELECT event_ts::DATE AS event_day, wiki, count(*) AS edit_count,
           rank() OVER (PARTITION BY event_ts::DATE ORDER BY count(*) DESC)::INTEGER AS day_rank
    FROM valid_events GROUP BY 1, 2
)
SELECT today.*, coalesce(yesterday.edit_count, 0) AS previous_count, yesterday.day_rank AS previous_rank,
       yesterday.day_rank - today.day_rank AS rank_gain
FROM daily today LEFT JOIN daily yesterday ON yesterday.wiki = today.wiki AND yesterday.event_day = today.event_day - 1

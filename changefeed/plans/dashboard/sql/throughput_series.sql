-- uses: recent_throughput
SELECT row_number() OVER (ORDER BY window_start, r.position)::INTEGER AS position, window_start, window_end, edit_count,
       coalesce(bot_edit_count, 0) AS bot_edit_count,
       greatest(edit_count - coalesce(r.bot_edit_count, 0), 0) AS human_edit_count, batch_written_at
FROM recent_throughput r

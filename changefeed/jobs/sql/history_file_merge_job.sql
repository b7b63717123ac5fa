-- A day is taken to be one file if it is finished, and otherwise one per hour, as it is for tables of a single file.
-- uses: stored_counts
SELECT series, batch_written_at::DATE AS write_day, write_day < max(write_day) OVER (PARTITION BY series) AS finished,
       count(*) AS row_count, count(DISTINCT batch_written_at) AS batch_count, sum(edit_count)::BIGINT AS edit_count_sum,
       min(batch_written_at) AS first_written_at, max(batch_written_at) AS last_written_at,
       if(finished, 1, count(DISTINCT hour(batch_written_at))) AS file_count
FROM stored_counts
GROUP BY series, write_day

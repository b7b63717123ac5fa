-- uses: warehouse_stream_job
SELECT series, window_start::DATE AS window_day, count(DISTINCT window_start) AS window_count, count(*) AS key_count,
       sum(edit_count)::BIGINT AS edit_count
FROM warehouse_stream_job
GROUP BY 1, 2

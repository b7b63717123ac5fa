WITH steps AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS step
    FROM message_log
), partitions AS (
    SELECT log_partition, count(*) AS record_count, sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
           count(*) FILTER (step > 1) AS gap_count
    FROM steps GROUP BY log_partition
), top_keys AS (
    SELECT log_partition, message_key, count(*) AS records
    FROM message_log WHERE message_key IS NOT NULL GROUP BY log_partition, message_key
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY records DESC, message_key) = 1
)
SELECT partitions.*, message_key AS top_key, coalesce(records, 0) AS top_key_count
FROM partitions LEFT JOIN top_keys USING (log_partition)

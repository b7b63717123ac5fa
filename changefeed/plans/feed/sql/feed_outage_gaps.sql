WITH connections AS (
    SELECT min(epoch_us(received_at)) AS opened, max(epoch_us(received_at)) AS closed
    FROM feed_lines GROUP BY connection_id
), openings AS (
    SELECT DISTINCT opened, (SELECT max(closed) FROM connections e WHERE e.opened < c.opened) AS covered_until
    FROM connections c
)
SELECT make_timestamp(covered_until) AS gap_start, make_timestamp(opened) AS gap_end,
       (opened - covered_until) // 1000 AS gap_ms
FROM openings
WHERE covered_until < opened

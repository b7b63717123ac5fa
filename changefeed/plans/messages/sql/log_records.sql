-- Every record of the log, with its payload as `object` if that is a JSON object.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM message_log)
SELECT * EXCLUDE (text) REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at),
       CASE WHEN regexp_matches(text, '^\s*\{') AND json_valid(text) THEN text END AS object
FROM texts

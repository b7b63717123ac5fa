-- Every record with its fields, parsed time and verdict.
-- uses: decode_messages
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z')
                        AND event_time NOT LIKE '0000%'
                   THEN try_cast(rtrim(event_time, 'Z') AS TIMESTAMP) END AS event_ts
    FROM log_records JOIN decode_messages USING (message_id)
)
SELECT *, CASE WHEN object IS NULL THEN 'malformed'
               WHEN schema_version IS DISTINCT FROM '1.0' THEN 'bad_version'
               WHEN event_ts IS NULL THEN 'bad_time'
               WHEN coalesce(wiki, '') = '' THEN 'no_wiki'
               ELSE 'valid' END AS verdict
FROM timed

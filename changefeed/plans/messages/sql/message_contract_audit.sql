-- uses: log_records
WITH fields AS (
    SELECT object, unnest(['event_time', 'ingest_time', 'source', 'schema_version', 'wiki', 'title', 'namespace_id',
                           'event_type', 'user', 'bot', 'minor', 'comment', 'meta_uri']) AS field
    FROM log_records WHERE object IS NOT NULL
), checked AS (
    SELECT coalesce(object ->> 'schema_version', '') AS schema_version, field,
           json_type(object, '$.' || field) AS found,
           CASE WHEN field = 'namespace_id'
                    THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(object ->> 'namespace_id' AS INTEGER) IS NOT NULL
                WHEN field IN ('bot', 'minor') THEN found = 'BOOLEAN'
                ELSE found = 'VARCHAR' END AS is_ok
    FROM fields
)
SELECT schema_version, field, count(*) FILTER (found IS NULL) AS missing_count,
       count(*) FILTER (found = 'NULL') AS null_count,
       count(*) FILTER (found <> 'NULL' AND NOT is_ok) AS wrong_type_count, count(*) FILTER (is_ok) AS ok_count
FROM checked
GROUP BY ALL

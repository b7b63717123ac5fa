-- Every captured line with the stripped text after 'data:', if it has any, and whether that is a JSON object.
WITH decoded AS (
    SELECT *, coalesce(
        try(decode(raw_line)),
        -- Cut the bytes into whole or broken-off UTF-8 sequences, and replace the broken ones.
        array_to_string([
            coalesce(try(decode(unhex(sequence))), chr(65533))
            FOR sequence IN regexp_extract_all(
                hex(raw_line),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..')
        ], '')) AS text
    FROM feed_lines
), payloads AS (
    SELECT line_id, connection_id, make_timestamp(epoch_us(received_at)) AS received_at,
           regexp_extract_all(text, '(?s)^[\s\v\x{85}\pZ]*data:[\s\v\x{85}\pZ]*(.*?)[\s\v\x{85}\pZ]*$', 1)[1] AS payload
    FROM decoded
)
SELECT *, coalesce(payload LIKE '{%' AND json_valid(payload), false) AS is_event FROM payloads

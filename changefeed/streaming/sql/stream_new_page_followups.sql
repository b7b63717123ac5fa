-- uses: valid_events
SELECT c.message_id AS creation_id, e.message_id AS edit_id, wiki, title,
       epoch_ms(e.event_ts) - epoch_ms(c.event_ts) AS delay_ms
FROM valid_events c JOIN valid_events e USING (wiki, title)
WHERE c.event_type = 'new' AND e.event_type = 'edit' AND title <> '' AND c."user" <> '' AND e."user" <> ''
  AND c."user" <> e."user" AND delay_ms BETWEEN 1 AND 3600000

-- The valid events that have a user and aren't flagged as a bot's.
-- uses: valid_events
SELECT *, "user" AS editor FROM valid_events WHERE "user" <> '' AND bot IS NOT TRUE

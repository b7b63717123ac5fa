-- uses: enriched_events
SELECT message_id, event_ts, wiki, event_type, bot, project_family, language, region FROM enriched_events

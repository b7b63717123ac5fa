-- Every valid event three times, once under its name in each series.
-- uses: enriched_events
SELECT *, unnest(['throughput', 'by_wiki', 'project_family']) AS series, unnest(['all', wiki, project_family]) AS name
FROM enriched_events

-- The valid events with the lookup's attributes or their defaults.
-- uses: valid_events, lookup_publish
SELECT e.*, coalesce(project_family, 'Other') AS project_family, coalesce(language, 'unknown') AS language,
       coalesce(region, 'unknown') AS region
FROM valid_events e LEFT JOIN lookup_publish USING (wiki)

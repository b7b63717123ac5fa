-- uses: valid_events, lookup_publish
WITH wikis AS (
    SELECT wiki, coalesce(events, 0) AS edit_count, project_family, source_rows IS NOT NULL AS is_listed,
           translate(trim(wiki, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT wiki, count(*) AS events FROM valid_events GROUP BY wiki) FULL JOIN lookup_publish USING (wiki)
), suggested AS (
    SELECT *, CASE WHEN NOT is_listed THEN min(wiki) FILTER (is_listed) OVER (PARTITION BY folded) END AS suggested_wiki
    FROM wikis
)
SELECT wiki, edit_count,
       CASE WHEN edit_count = 0 THEN 'unused' WHEN project_family IS NOT NULL THEN 'matched'
            WHEN is_listed THEN 'no_family' WHEN suggested_wiki IS NOT NULL THEN 'near_match'
            ELSE 'unlisted' END AS status,
       suggested_wiki
FROM suggested

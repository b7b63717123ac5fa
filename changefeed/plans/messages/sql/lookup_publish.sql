WITH entries AS (
    SELECT wiki, nullif(project_family, '') AS project_family, nullif(language, '') AS language,
           nullif(region, '') AS region
    FROM wiki_lookup WHERE wiki <> ''
)
SELECT *, count(*) OVER (PARTITION BY wiki) AS source_rows
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY wiki ORDER BY project_family NULLS FIRST, language NULLS FIRST, region NULLS FIRST) = 1

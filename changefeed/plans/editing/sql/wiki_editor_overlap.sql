-- uses: human_events
WITH members AS (
    SELECT wiki, editor, count(*) OVER (PARTITION BY wiki) AS editors
    FROM (SELECT DISTINCT wiki, editor FROM human_events)
)
SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared_editors,
       count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members a JOIN members b ON a.editor = b.editor AND a.wiki < b.wiki
GROUP BY a.wiki, b.wiki, a.editors, b.editors

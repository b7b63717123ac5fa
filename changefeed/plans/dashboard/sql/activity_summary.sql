-- uses: top_wikis, top_families
WITH latest AS (
    SELECT * FROM latest_batch_rows WHERE series = 'throughput'
    ORDER BY window_start, edit_count DESC, bot_edit_count DESC NULLS LAST, window_end DESC NULLS LAST LIMIT 1
), leaders AS (
    SELECT (SELECT latest FROM latest) AS t, (SELECT top_wikis FROM top_wikis WHERE position = 1) AS w,
           (SELECT top_families FROM top_families WHERE position = 1) AS f
)
SELECT t.window_start AS latest_window_start, t.window_end AS latest_window_end,
       coalesce(t.batch_written_at, w.batch_written_at) AS latest_batch_written_at,
       coalesce(t.edit_count, 0) AS latest_edit_count, coalesce(t.bot_edit_count, 0) AS latest_bot_edit_count,
       greatest(latest_edit_count - latest_bot_edit_count, 0) AS latest_human_edit_count,
       -- Printing the double in full exposes its exact binary value.
       coalesce(round(printf('%.20f', latest_bot_edit_count / nullif(latest_edit_count, 0) * 100)::DECIMAL(38, 20), 1),
                0)::DOUBLE AS latest_bot_percentage,
       w.wiki AS top_wiki, coalesce(w.edit_count, 0) AS top_wiki_edit_count,
       f.project_family AS top_project_family, coalesce(f.edit_count, 0) AS top_project_family_edit_count
FROM leaders

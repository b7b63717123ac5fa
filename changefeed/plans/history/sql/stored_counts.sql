-- The rows of all three histories.
SELECT series, name, make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end, edit_count, bot_edit_count,
       make_timestamp(epoch_us(batch_written_at)) AS batch_written_at
FROM (SELECT 'throughput' AS series, 'all' AS name, * FROM throughput_history
      UNION ALL BY NAME SELECT 'by_wiki' AS series, wiki AS name, * FROM wiki_history
      UNION ALL BY NAME SELECT 'project_family' AS series, project_family AS name, * FROM family_history)

SELECT report_id, count(*) AS results, list_sort(list_distinct(list(source_key))) AS source_keys
FROM (
  SELECT DISTINCT source_bucket, source_key,
    CASE WHEN strpos(source_key, '/') > 0 THEN split_part(split_part(source_key, '/', 2), '.', 1) END AS report_id
  FROM result_docs WHERE source_key LIKE '%/custom\_output/%/result.json' ESCAPE '\'
) k
GROUP BY report_id HAVING count(*) >= 2

-- uses: current_results
SELECT DISTINCT report_id, 'enriched/' || report_id || '/' || report_id || '_enriched.csv' AS enriched_key,
  's3://tip-extraction-output/enriched/' || report_id || '/' || report_id || '_enriched.csv' AS enriched_uri
FROM current_results WHERE report_id IS NOT NULL

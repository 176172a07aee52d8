-- uses: current_results
SELECT source_bucket, source_key, pdf_key,
  coalesce(pdf_key IN (SELECT object_key FROM source_pdfs), false) AS in_listing
FROM (
  SELECT source_bucket, source_key,
    CASE WHEN starts_with(source_key, 'extracted/') AND strpos(substr(source_key, 11), '.json/') > 0
         THEN substr(source_key, 11, strpos(substr(source_key, 11), '.json/') - 1) END AS pdf_key
  FROM current_results
) c

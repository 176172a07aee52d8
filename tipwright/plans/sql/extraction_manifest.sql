SELECT DISTINCT bucket, object_key, 's3://' || bucket || '/' || object_key AS input_uri,
  's3://tip-extraction-output/extracted/' || object_key || '.json' AS output_uri
FROM source_pdfs

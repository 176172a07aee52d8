-- uses: latest_documents
SELECT d.bucket, d.object_key, count(DISTINCT r.source_key) AS results,
  min(r.written_at) AS first_result_at,
  CAST((epoch_us(min(r.written_at)) - epoch_us(any_value(d.uploaded_at))) / 1e6 AS DOUBLE) AS latency_seconds
FROM latest_documents d JOIN result_docs r ON starts_with(r.source_key, 'extracted/' || d.object_key || '.json/')
GROUP BY d.bucket, d.object_key

SELECT bucket, object_key, uploaded_at, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key
    ORDER BY uploaded_at DESC, size_bytes DESC, etag DESC) AS rn FROM source_pdfs
) d WHERE rn = 1

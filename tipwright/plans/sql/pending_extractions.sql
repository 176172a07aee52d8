-- uses: latest_documents
SELECT d.bucket, d.object_key, d.uploaded_at, d.size_bytes FROM latest_documents d
WHERE NOT EXISTS (SELECT 1 FROM result_docs r WHERE starts_with(r.source_key, 'extracted/' || d.object_key || '.json/'))

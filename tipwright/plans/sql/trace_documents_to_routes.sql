-- uses: lead_results, current_results
SELECT bucket, object_key, results,
  CASE WHEN results = 0 THEN 'awaiting_extraction' WHEN NOT usable THEN 'unusable_result'
       WHEN len(routes) = 0 THEN 'no_lead' ELSE 'routed' END AS stage, routes
FROM (
  SELECT p.bucket, p.object_key, count(DISTINCT (r.source_bucket, r.source_key)) FILTER (WHERE r.source_key IS NOT NULL) AS results,
    coalesce(bool_or(c.is_object), false) AS usable,
    coalesce(list_sort(list(DISTINCT l.route) FILTER (WHERE l.route IS NOT NULL)), []) AS routes
  FROM (SELECT DISTINCT bucket, object_key FROM source_pdfs) p
  LEFT JOIN (SELECT DISTINCT source_bucket, source_key FROM result_docs) r
    ON starts_with(r.source_key, 'extracted/' || p.object_key || '.json/')
  LEFT JOIN current_results c ON c.source_bucket = r.source_bucket AND c.source_key = r.source_key
  LEFT JOIN (SELECT DISTINCT source_bucket, source_key, route FROM lead_results) l
    ON l.source_bucket = r.source_bucket AND l.source_key = r.source_key
  GROUP BY p.bucket, p.object_key
) t

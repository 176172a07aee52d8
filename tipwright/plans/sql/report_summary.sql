-- uses: enriched, isp_routes, carrier_routes
SELECT b.report_id, b.results, b.entries, b.addresses,
  coalesce(i.n, 0) AS isp_rows, coalesce(c.n, 0) AS carrier_numbers, b.first_pkt, b.last_pkt
FROM (
  SELECT report_id, count(DISTINCT (source_bucket, source_key)) AS results,
    count(raw_ip_entry) AS entries, count(DISTINCT ip_address) AS addresses,
    min(timestamp_pkt) AS first_pkt, max(timestamp_pkt) AS last_pkt
  FROM enriched WHERE report_id IS NOT NULL GROUP BY report_id
) b
LEFT JOIN (SELECT report_id, count(*) AS n FROM isp_routes GROUP BY report_id) i USING (report_id)
LEFT JOIN (SELECT report_id, count(*) AS n FROM carrier_routes GROUP BY report_id) c USING (report_id)

-- uses: enriched, carrier_routes
SELECT n.operator, n.mobile_clean, n.report_id, n.report_number,
  a.first_pkt, a.last_pkt, a.entries, a.addresses
FROM carrier_routes n
JOIN (
  SELECT report_id, min(timestamp_pkt) AS first_pkt, max(timestamp_pkt) AS last_pkt,
    count(raw_ip_entry) AS entries, count(DISTINCT ip_address) AS addresses
  FROM enriched GROUP BY report_id
) a ON n.report_id = a.report_id

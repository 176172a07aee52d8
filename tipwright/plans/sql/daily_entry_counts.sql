-- uses: enriched
SELECT CAST(substr(timestamp_pkt, 1, 10) AS DATE) AS local_date, count(*) AS entries,
  count(DISTINCT ip_address) AS addresses, count(DISTINCT report_id) AS reports
FROM enriched WHERE timestamp_pkt IS NOT NULL GROUP BY 1

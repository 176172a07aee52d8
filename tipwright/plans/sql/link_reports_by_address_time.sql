-- uses: enriched
SELECT ip_address, timestamp_pkt, count(DISTINCT report_id) AS report_count,
  list_sort(list_distinct(list(report_id))) AS report_ids
FROM enriched WHERE ip_address IS NOT NULL AND timestamp_pkt IS NOT NULL
GROUP BY ip_address, timestamp_pkt HAVING count(DISTINCT report_id) >= 2

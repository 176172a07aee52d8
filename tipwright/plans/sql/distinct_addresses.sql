-- uses: parsed_entries
SELECT ip_address, count(*) AS entries, count(DISTINCT report_id) AS reports
FROM parsed_entries WHERE raw_ip_entry IS NOT NULL AND ip_address IS NOT NULL GROUP BY ip_address

-- uses: isp_rows
SELECT source_bucket, source_key, pos, report_id, ip_address, timestamp_pkt, hosting_company FROM isp_rows

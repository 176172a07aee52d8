-- uses: legacy_records
SELECT file_id, file_key, row_no,
  CASE WHEN list_position(header, 'source_bucket') IS NOT NULL THEN vals[list_position(header, 'source_bucket')] END AS source_bucket,
  CASE WHEN list_position(header, 'source_key') IS NOT NULL THEN vals[list_position(header, 'source_key')] END AS source_key,
  CASE WHEN list_position(header, 'priority_level') IS NOT NULL THEN vals[list_position(header, 'priority_level')] END AS priority_level,
  CASE WHEN list_position(header, 'mobile_phone') IS NOT NULL THEN vals[list_position(header, 'mobile_phone')] END AS mobile_phone,
  CASE WHEN list_position(header, 'report_number') IS NOT NULL THEN vals[list_position(header, 'report_number')] END AS report_number,
  CASE WHEN list_position(header, 'esp') IS NOT NULL THEN vals[list_position(header, 'esp')] END AS esp,
  CASE WHEN list_position(header, 'imei') IS NOT NULL THEN vals[list_position(header, 'imei')] END AS imei,
  CASE WHEN list_position(header, 'email') IS NOT NULL THEN vals[list_position(header, 'email')] END AS email,
  CASE WHEN list_position(header, 'raw_ip_entry') IS NOT NULL THEN vals[list_position(header, 'raw_ip_entry')] END AS raw_ip_entry,
  CASE WHEN list_position(header, 'ip_address') IS NOT NULL THEN vals[list_position(header, 'ip_address')] END AS ip_address,
  CASE WHEN list_position(header, 'ip_type') IS NOT NULL THEN vals[list_position(header, 'ip_type')] END AS ip_type,
  CASE WHEN list_position(header, 'port') IS NOT NULL THEN vals[list_position(header, 'port')] END AS port,
  CASE WHEN list_position(header, 'timestamp_utc') IS NOT NULL THEN vals[list_position(header, 'timestamp_utc')] END AS timestamp_utc,
  CASE WHEN list_position(header, 'timestamp_pkt') IS NOT NULL THEN vals[list_position(header, 'timestamp_pkt')] END AS timestamp_pkt,
  CASE WHEN list_position(header, 'hosting_company') IS NOT NULL THEN vals[list_position(header, 'hosting_company')] END AS hosting_company,
  CASE WHEN list_position(header, 'asn_org') IS NOT NULL THEN vals[list_position(header, 'asn_org')] END AS asn_org,
  CASE WHEN list_position(header, 'hostname') IS NOT NULL THEN vals[list_position(header, 'hostname')] END AS hostname,
  CASE WHEN list_position(header, 'country') IS NOT NULL THEN vals[list_position(header, 'country')] END AS country,
  CASE WHEN list_position(header, 'region') IS NOT NULL THEN vals[list_position(header, 'region')] END AS region,
  CASE WHEN list_position(header, 'city') IS NOT NULL THEN vals[list_position(header, 'city')] END AS city
FROM legacy_records

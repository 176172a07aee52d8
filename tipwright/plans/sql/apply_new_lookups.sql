-- uses: enriched, early_lookups
SELECT report_id, ip_address, old_hosting_company, new_hosting_company,
  CASE WHEN now_isp AND NOT was_isp THEN 'gained' WHEN was_isp AND NOT now_isp THEN 'lost' END AS isp_change
FROM (
  SELECT DISTINCT e.report_id, e.ip_address, o.org AS old_hosting_company,
    e.hosting_company AS new_hosting_company,
    coalesce(o.org LIKE '%PTCL%' OR o.org LIKE '%Pakistan Telecommunication%', false) AS was_isp,
    coalesce(e.hosting_company LIKE '%PTCL%' OR e.hosting_company LIKE '%Pakistan Telecommunication%', false) AS now_isp
  FROM enriched e LEFT JOIN early_lookups o ON e.ip_address = o.ip_address
  WHERE e.ip_address IS NOT NULL AND (
    o.org IS DISTINCT FROM e.hosting_company OR o.hostname IS DISTINCT FROM e.hostname
    OR o.country IS DISTINCT FROM e.country OR o.region IS DISTINCT FROM e.region
    OR o.city IS DISTINCT FROM e.city)
) c

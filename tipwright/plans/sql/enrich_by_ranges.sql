-- uses: ranged_addresses
SELECT ip_address, ip_number, block_id, org AS hosting_company, country, region, city
FROM (
  SELECT a.ip_address, a.ip_number, b.block_id, b.org, b.country, b.region, b.city,
    row_number() OVER (PARTITION BY a.ip_address ORDER BY b.ip_end - b.ip_start ASC NULLS LAST,
                       b.block_id ASC NULLS LAST) AS rn
  FROM ranged_addresses a LEFT JOIN ip_blocks b ON a.ip_number BETWEEN b.ip_start AND b.ip_end
) x WHERE rn = 1
